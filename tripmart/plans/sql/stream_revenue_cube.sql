SELECT
    pickup_borough,
    payment_type,
    grouping(pickup_borough, payment_type)::INT AS grouping_level,
    count(*) AS num_trips,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue,
    avg(tip_amount) AS avg_tip_amount
FROM named_facts
GROUP BY CUBE (pickup_borough, payment_type)
HAVING num_trips > 0
