SELECT
    vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid, total_amount,
    copies, files, first_month, last_month
FROM (
    SELECT
        * EXCLUDE (source_month),
        count(*) AS copies, count(DISTINCT source_month) AS files,
        min(source_month) AS first_month, max(source_month) AS last_month
    FROM raw_trips
    GROUP BY ALL
)
WHERE copies > 1
