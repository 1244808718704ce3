SELECT
    pickup_year AS trip_year,
    pickup_borough,
    (row_number() OVER (
        PARTITION BY pickup_year, pickup_borough
        ORDER BY coalesce(sum(total_amount), 0) DESC, pulocationid, dolocationid
    ))::INT AS route_rank,
    pulocationid AS pickup_location_id,
    dolocationid AS dropoff_location_id,
    pickup_zone,
    dropoff_zone,
    count(*) AS trips,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
FROM named_facts
GROUP BY pickup_year, pickup_borough, pulocationid, dolocationid, pickup_zone, dropoff_zone
QUALIFY route_rank <= 10
