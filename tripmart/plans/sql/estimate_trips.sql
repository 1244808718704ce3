SELECT request_id, pickup_zone, dropoff_zone, pickup_time, avg_duration, avg_price, status
FROM estimates
