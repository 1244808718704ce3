SELECT
    pulocationid AS zone_id,
    isodow(pickup_date)::INT AS weekday,
    hour(pickup_datetime)::INT AS pickup_hour,
    count(*) AS trips,
    avg(trip_duration_minutes) AS avg_duration,
    avg(total_amount) AS avg_price,
    avg(tip_amount) AS avg_tip,
    count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS zone_share
FROM facts
GROUP BY pulocationid, weekday, pickup_hour
