SELECT datetime_id, count(*) AS facts, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
FROM facts
GROUP BY datetime_id
