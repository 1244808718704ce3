SELECT
    pickup_borough,
    dropoff_borough,
    grouping(pickup_borough, dropoff_borough)::INT AS grouping_level,
    count(*) AS trips,
    count(DISTINCT location_id) AS routes,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
FROM named_facts
GROUP BY CUBE (pickup_borough, dropoff_borough)
