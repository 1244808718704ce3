WITH recovered AS (
    SELECT * EXCLUDE (reason)
        REPLACE (date_trunc('month', lpep_pickup_datetime)::DATE AS source_month)
    FROM screened
    WHERE reason = 'outside_month'
        AND pulocationid IN (SELECT locationid FROM zones)
        AND dolocationid IN (SELECT locationid FROM zones)
    EXCEPT
    FROM raw_trips
)
SELECT
    source_month,
    file_totals.facts AS facts_before,
    count(lpep_pickup_datetime) AS trips_added,
    facts_before + trips_added AS facts_after,
    (revenue + coalesce(sum(try_cast(total_amount AS DECIMAL(18, 2))), 0))::DECIMAL(28, 2)
        AS revenue_after
FROM file_totals LEFT JOIN recovered USING (source_month)
GROUP BY source_month, file_totals.facts, revenue
