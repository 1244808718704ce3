SELECT key_name, key_value, count(*) AS occurrences
FROM (
    SELECT 'datetime_id' AS key_name, datetime_id AS key_value
    FROM (SELECT DISTINCT reissued, source_month, datetime_id FROM clean_editions)
    UNION ALL SELECT 'locationid', locationid::VARCHAR FROM zone_lookup
    UNION ALL SELECT 'locationid', locationid::VARCHAR FROM zone_updates
    UNION ALL SELECT 'address_key', translate(address, ' ,', '+') FROM gazetteer
)
GROUP BY key_name, key_value
HAVING key_value IS NULL OR occurrences > 1
