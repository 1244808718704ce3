WITH numbers AS (
    SELECT
        source_month, column_name, number,
        CASE column_name
            WHEN 'trip_distance' THEN number
            WHEN 'passenger_count' THEN try_cast(round(number) AS INT)::DOUBLE
            ELSE try_cast(number AS DECIMAL(18, 2))::DOUBLE
        END AS as_stored
    FROM raw_trips UNPIVOT INCLUDE NULLS (number FOR column_name IN (
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
        passenger_count, trip_distance
    ))
),
problems AS (
    SELECT
        source_month, column_name,
        CASE
            WHEN number IS NULL THEN 'null'
            WHEN isnan(number) THEN 'nan'
            WHEN isinf(number) OR as_stored IS NULL THEN 'overflow'
            WHEN abs(as_stored - number) > 1e-6 THEN 'rounded'
        END AS problem
    FROM numbers
    UNION ALL
    SELECT
        source_month, 'store_and_fwd_flag',
        CASE
            WHEN store_and_fwd_flag IS NULL THEN 'null'
            WHEN length(store_and_fwd_flag) > 255 THEN 'too_long'
        END
    FROM raw_trips
)
SELECT *, count(*) AS value_count FROM problems WHERE problem IS NOT NULL GROUP BY ALL
