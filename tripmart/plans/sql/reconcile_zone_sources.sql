SELECT
    id AS zone_id,
    locationid IS NOT NULL AS in_lookup,
    (SELECT count(*) FROM shape_labels WHERE own_id = id) AS shapes,
    EXISTS (FROM shape_labels AS shape WHERE own_id = id AND shape.zone = listed.zone)
        AS name_agrees,
    EXISTS (FROM shape_labels AS shape WHERE own_id = id AND shape.first_of_name) AS first_of_name,
    (SELECT count(*) FROM raw_trips WHERE pulocationid = id) AS pickups,
    (SELECT count(*) FROM raw_trips WHERE dolocationid = id) AS dropoffs
FROM (
    SELECT locationid AS id FROM zone_lookup
    UNION SELECT own_id FROM shape_labels
    UNION SELECT pulocationid FROM raw_trips
    UNION SELECT dolocationid FROM raw_trips
)
LEFT JOIN zone_lookup AS listed ON locationid = id
WHERE id IS NOT NULL
