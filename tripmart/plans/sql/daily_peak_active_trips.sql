WITH lasting AS (FROM facts WHERE dropoff_datetime > pickup_datetime),
levels AS (
    SELECT
        moment,
        count(*) FILTER (step = 1) AS started,
        sum(sum(step)) OVER (ORDER BY moment) AS active
    FROM (
        SELECT pickup_datetime AS moment, 1 AS step FROM lasting
        UNION ALL SELECT dropoff_datetime, -1 FROM lasting
        UNION ALL SELECT DISTINCT pickup_date::TIMESTAMP, 0 FROM lasting
    )
    GROUP BY moment
)
SELECT
    moment::DATE AS trip_date,
    sum(started)::BIGINT AS trips_started,
    max(active)::BIGINT AS peak_active,
    first(moment ORDER BY active DESC, moment) AS peak_at
FROM levels
GROUP BY trip_date
HAVING trips_started > 0
