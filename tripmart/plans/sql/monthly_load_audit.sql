SELECT
    source_month,
    count(*) AS rows_read,
    count(*) FILTER (reason = 'negative_amount') AS negative_rows,
    count(*) FILTER (reason IN ('no_pickup_time', 'outside_month')) AS outside_month_rows,
    count(*) FILTER (reason = 'unknown_zone') AS unknown_zone_rows,
    count(*) FILTER (is_fact) AS facts,
    count(*) FILTER (is_fact AND (vendorid IN (1, 2)) IS NOT TRUE) AS unknown_vendor,
    count(*) FILTER (is_fact AND (ratecodeid IN (1, 2, 3, 4, 5, 6)) IS NOT TRUE)
        AS unknown_ratecode,
    count(*) FILTER (is_fact AND (payment_type IN (1, 2, 3, 4, 5, 6)) IS NOT TRUE)
        AS unknown_payment,
    count(*) FILTER (is_fact AND (trip_type IN (1, 2)) IS NOT TRUE) AS unknown_trip_type,
    count(*) FILTER (
        is_fact AND (lpep_dropoff_datetime > lpep_pickup_datetime) IS NOT TRUE
    ) AS bad_duration,
    count(*) FILTER (is_fact AND isnan(total_amount) IS NOT FALSE) AS missing_total
FROM (SELECT *, reason IS NULL AS is_fact FROM screened)
GROUP BY source_month
