SELECT
    pulocationid AS zone_id, pickup_date AS trip_date, count(*) AS trips,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
FROM facts
GROUP BY pulocationid, pickup_date
