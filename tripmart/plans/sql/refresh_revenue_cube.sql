SELECT
    pickup_year AS trip_year,
    pickup_month AS trip_month,
    grouping(pickup_year, pickup_month)::INT AS grouping_level,
    count(*) FILTER (NOT is_after) AS trips_before,
    count(*) FILTER (is_after) AS trips_after,
    coalesce(sum(total_amount) FILTER (NOT is_after), 0)::DECIMAL(28, 2) AS revenue_before,
    coalesce(sum(total_amount) FILTER (is_after), 0)::DECIMAL(28, 2) AS revenue_after
FROM (SELECT *, false AS is_after FROM facts UNION ALL SELECT *, true FROM facts_after_reissue)
GROUP BY CUBE (pickup_year, pickup_month)
