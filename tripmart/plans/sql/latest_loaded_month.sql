SELECT
    max(source_month) AS latest_month,
    coalesce(latest_month + INTERVAL 1 MONTH, DATE '2015-01-01')::DATE AS next_month,
    strftime(next_month, 'green_tripdata_%Y-%m.parquet') AS next_file
FROM facts
