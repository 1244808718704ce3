SELECT
    table_name, key_name, key_value, if(key_value IS NULL, 'null_key', 'repeated_key') AS violation,
    count(*) AS row_count, min(row_id) AS first_row_id
FROM stored_members
GROUP BY table_name, key_name, key_value
HAVING key_value IS NULL OR count(*) > 1
UNION ALL
SELECT 'trip_fact', key_name, key_value, 'orphan', count(*), min(row_id)
FROM stored_references ANTI JOIN stored_members USING (key_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY key_name, key_value
