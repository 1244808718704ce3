SELECT
    57::BIGINT AS zone_a, 112::BIGINT AS zone_b, count(*) AS trips,
    avg(trip_duration_minutes) AS avg_duration, avg(total_amount) AS avg_price
FROM facts
WHERE location_id IN ('57-112', '112-57')
