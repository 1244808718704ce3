WITH errors AS (
    SELECT
        source_month,
        abs(trip_duration_minutes - avg(trip_duration_minutes) OVER earlier) AS duration,
        abs(total_amount - avg(total_amount) OVER earlier) AS price
    FROM facts
    WINDOW earlier AS (
        PARTITION BY zone_a, zone_b ORDER BY source_month
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT
    source_month, count(*) AS trips,
    count(duration) AS duration_scored, avg(duration) AS duration_mae,
    count(price) AS price_scored, avg(price) AS price_mae
FROM errors
GROUP BY source_month
