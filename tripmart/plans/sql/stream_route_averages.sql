SELECT
    zone_a, zone_b, count(*) AS trips, max(pickup_datetime) AS last_pickup,
    avg(trip_duration_minutes) AS avg_duration, avg(total_amount) AS avg_price
FROM facts
GROUP BY zone_a, zone_b
