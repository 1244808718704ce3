WITH hours AS (
    SELECT
        zone_id, date_trunc('hour', moment) AS hour_start,
        sum(departs)::BIGINT AS pickups, sum(1 - departs)::BIGINT AS dropoffs
    FROM (
        SELECT pulocationid AS zone_id, pickup_datetime AS moment, 1 AS departs FROM facts
        UNION ALL SELECT dolocationid, dropoff_datetime, 0 FROM facts
    )
    WHERE moment IS NOT NULL
    GROUP BY zone_id, hour_start
)
SELECT
    *,
    (sum(dropoffs - pickups) OVER (
        PARTITION BY zone_id, hour_start::DATE ORDER BY hour_start
    ))::BIGINT AS running_balance
FROM hours
