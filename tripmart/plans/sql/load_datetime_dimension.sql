SELECT DISTINCT
    datetime_id, pickup_date, pickup_year, pickup_month, dropoff_date, dropoff_year, dropoff_month
FROM facts
