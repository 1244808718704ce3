SELECT
    source_month,
    date_trunc('month', lpep_pickup_datetime)::DATE AS pickup_month,
    date_diff('month', lpep_pickup_datetime, source_month)::INT AS months_late,
    count(*) AS trips,
    coalesce(sum(try_cast(total_amount AS DECIMAL(18, 2))), 0)::DECIMAL(28, 2) AS revenue
FROM raw_trips
WHERE months_late IS DISTINCT FROM 0
GROUP BY ALL
