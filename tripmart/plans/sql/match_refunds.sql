WITH counted AS (
    SELECT
        lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
        pulocationid, dolocationid, abs(total) AS amount,
        count(*) FILTER (total < 0) AS refunds, count(*) FILTER (total > 0) AS charges
    FROM (SELECT *, try_cast(total_amount AS DECIMAL(18, 2)) AS total FROM raw_trips)
    GROUP BY ALL
)
SELECT *, least(refunds, charges) AS matched, (matched * amount)::DECIMAL(28, 2) AS reversed_amount
FROM counted
WHERE refunds > 0
