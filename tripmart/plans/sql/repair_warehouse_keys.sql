WITH derivable AS (
    SELECT table_name, key_name, unnest(range(1, codes + 1) || [99])::VARCHAR AS key_value
    FROM (
        VALUES ('vendor_dim', 'vendor_id', 2), ('ratecode_dim', 'ratecode_id', 6),
            ('payment_dim', 'payment_type', 6), ('trip_dim', 'trip_type', 2)
    ) AS standard (table_name, key_name, codes)
    UNION
    SELECT 'datetime_dim', 'datetime_id', datetime_id
    FROM stored_trip_fact
    WHERE datetime_id = try_cast(datetime_id[:10] AS DATE)::VARCHAR || '-'
        || coalesce(try_cast(datetime_id[12:21] AS DATE)::VARCHAR, 'NaT')
)
SELECT table_name, row_id, key_value, 'quarantined' AS action
FROM stored_members
QUALIFY key_value IS NULL OR row_id > min(row_id) OVER (PARTITION BY key_name, key_value)
UNION ALL
SELECT table_name, NULL, key_value, 'added'
FROM derivable ANTI JOIN stored_members USING (key_name, key_value)
UNION ALL
SELECT
    'trip_fact', row_id, NULL,
    if(bool_or(key_name IN ('datetime_id', 'location_id')), 'quarantined', 'recoded')
FROM stored_references
ANTI JOIN stored_members USING (key_name, key_value)
ANTI JOIN derivable USING (key_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY row_id
