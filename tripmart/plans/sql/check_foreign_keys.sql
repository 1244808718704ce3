SELECT source_month, 'location_id' AS key_name, location_id, NULL::DOUBLE AS code, count(*) AS trips
FROM clean
WHERE reason = 'unknown_zone'
GROUP BY source_month, location_id
UNION ALL
SELECT source_month, key_name, NULL, code, count(*)
FROM (
    SELECT source_month, vendorid AS vendor_id, ratecodeid AS ratecode_id, payment_type, trip_type
    FROM screened
    WHERE reason IS NULL OR reason = 'unknown_zone'
) UNPIVOT (code FOR key_name IN (vendor_id, ratecode_id, payment_type, trip_type))
WHERE NOT isnan(code) AND code NOT IN (1, 2, 99)
    AND (key_name IN ('vendor_id', 'trip_type') OR code NOT IN (3, 4, 5, 6))
GROUP BY source_month, key_name, code
