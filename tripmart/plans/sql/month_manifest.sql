SELECT
    source_month,
    strftime(source_month, 'green_tripdata_%Y-%m.parquet') AS file_name,
    count(raw_trips.source_month) AS row_count,
    row_count > 0 AS delivered
FROM (
    SELECT unnest(generate_series(min(source_month), max(source_month), INTERVAL 1 MONTH))::DATE
    FROM raw_trips
) AS calendar (source_month)
LEFT JOIN raw_trips USING (source_month)
GROUP BY source_month
