WITH timed AS (
    SELECT
        *,
        CASE WHEN pickup_time SIMILAR TO '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?'
            THEN hour(try_cast(pickup_time AS TIME))::INT
        END AS pickup_hour
    FROM estimates
),
hourly AS (
    SELECT
        zone_a, zone_b, hour(pickup_datetime)::INT AS pickup_hour, count(*) AS trips,
        avg(trip_duration_minutes) AS avg_duration, avg(total_amount) AS avg_price
    FROM facts
    GROUP BY ALL
    HAVING trips >= 5
)
SELECT
    request_id, status, pickup_hour,
    CASE WHEN hourly.trips IS NOT NULL THEN 'hour' WHEN status = 'ok' THEN 'route' END AS basis,
    coalesce(hourly.trips, timed.trips, 0) AS trips,
    if(basis = 'hour', hourly.avg_duration, timed.avg_duration) AS avg_duration,
    if(basis = 'hour', hourly.avg_price, timed.avg_price) AS avg_price
FROM timed LEFT JOIN hourly USING (zone_a, zone_b, pickup_hour)
