SELECT payment_type, count(*) AS num_trips, avg(tip_amount) AS avg_tip_amount
FROM facts
GROUP BY ALL
ORDER BY num_trips DESC, payment_type
