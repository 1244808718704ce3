SELECT * EXCLUDE (source_month)
FROM fact_rows
WHERE source_month BETWEEN DATE '2015-01-01' AND DATE '2023-12-01'
