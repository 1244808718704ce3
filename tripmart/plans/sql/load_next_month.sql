SELECT * EXCLUDE (source_month)
FROM fact_rows
WHERE source_month = (
    SELECT coalesce(max(source_month) + INTERVAL 1 MONTH, DATE '2015-01-01')
    FROM facts
    WHERE source_month <= DATE '2024-01-01'
)
