SELECT
    zone_a, zone_b,
    count(*) FILTER (source_month <= DATE '2023-12-01') AS trips_before,
    count(*) FILTER (source_month > DATE '2023-12-01') AS trips_added,
    avg(trip_duration_minutes) AS avg_duration, avg(total_amount) AS avg_price
FROM facts
GROUP BY zone_a, zone_b
