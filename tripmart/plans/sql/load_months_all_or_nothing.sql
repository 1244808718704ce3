WITH marked AS (
    SELECT
        source_month,
        reason,
        reason IS NULL OR reason = 'unknown_zone' AS is_clean,
        length(store_and_fwd_flag) > 255
            OR (NOT isnan(passenger_count) AND try_cast(round(passenger_count) AS INT) IS NULL)
            OR len(list_filter(
                [
                    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                    total_amount
                ],
                lambda amount: NOT isnan(amount) AND try_cast(amount AS DECIMAL(18, 2)) IS NULL
            )) > 0 AS is_unfit
    FROM screened
)
SELECT
    source_month,
    count(*) FILTER (is_clean) AS clean_rows,
    count(*) FILTER (reason = 'unknown_zone') AS key_violations,
    count(*) FILTER (is_clean AND is_unfit) AS type_violations,
    if(key_violations + type_violations > 0, 'refused', 'loaded') AS status,
    if(status = 'loaded', clean_rows, 0) AS facts_stored
FROM marked
GROUP BY source_month
