SELECT
    pickup_year AS trip_year,
    pickup_month AS trip_month,
    grouping(pickup_year, pickup_month)::INT AS grouping_level,
    sum(total_amount)::DECIMAL(28, 2) AS total_transaction_amount
FROM facts
GROUP BY CUBE (pickup_year, pickup_month)
ORDER BY trip_year NULLS LAST, trip_month NULLS LAST
