SELECT
    pickup_year AS trip_year, pickup_borough, count(*) AS trips,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
FROM named_facts
GROUP BY pickup_year, pickup_borough
