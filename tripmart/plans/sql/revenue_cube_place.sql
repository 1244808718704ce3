SELECT
    pickup_borough,
    pickup_zone,
    grouping(pickup_borough, pickup_zone)::INT AS grouping_level,
    sum(total_amount)::DECIMAL(28, 2) AS total_transaction_amount
FROM named_facts
GROUP BY CUBE (pickup_borough, pickup_zone)
ORDER BY pickup_borough NULLS LAST, pickup_zone NULLS LAST, grouping_level
