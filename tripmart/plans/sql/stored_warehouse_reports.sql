WITH amounts AS (
    SELECT
        datetime_id, location_id, payment_type,
        try_cast(total_amount AS DECIMAL(18, 2)) AS total,
        try_cast(tip_amount AS DECIMAL(18, 2)) AS tip
    FROM stored_trip_fact
)
SELECT
    report, grouping_level::INT AS grouping_level,
    trip_year, trip_month, pickup_borough, pickup_zone,
    payment_type, total::DECIMAL(28, 2) AS total_transaction_amount, num_trips, avg_tip_amount
FROM (
    SELECT
        'time' AS report, grouping(pickup_year, pickup_month) AS grouping_level,
        pickup_year AS trip_year, pickup_month AS trip_month, sum(total) AS total
    FROM amounts JOIN stored_datetime_dim USING (datetime_id)
    GROUP BY CUBE (pickup_year, pickup_month)
    UNION ALL BY NAME
    SELECT
        'place' AS report, grouping(pickup_borough, pickup_zone) AS grouping_level,
        pickup_borough, pickup_zone, sum(total) AS total
    FROM amounts JOIN stored_location_dim USING (location_id)
    GROUP BY CUBE (pickup_borough, pickup_zone)
    UNION ALL BY NAME
    SELECT
        'payment' AS report, 0 AS grouping_level,
        payment_type, count(*) AS num_trips, avg(tip) AS avg_tip_amount
    FROM amounts
    GROUP BY payment_type
)
