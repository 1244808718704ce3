WITH sums AS (
    SELECT
        pickup_year AS trip_year, code_name, code, count(*) AS trips,
        coalesce(sum(COLUMNS([
            'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
            'improvement_surcharge', 'total_amount'
        ])), 0)::DECIMAL(28, 2)
    FROM facts UNPIVOT (code FOR code_name IN (vendor_id, ratecode_id, payment_type, trip_type))
    GROUP BY pickup_year, code_name, code
)
SELECT
    *,
    total_amount::DOUBLE
        / nullif(sum(total_amount) OVER (PARTITION BY trip_year, code_name), 0) AS revenue_share
FROM sums
