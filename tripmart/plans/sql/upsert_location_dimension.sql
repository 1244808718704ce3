WITH merged AS (
    SELECT
        locationid,
        if(later.locationid IS NULL, earlier.borough, later.borough) AS borough,
        if(later.locationid IS NULL, earlier.zone, later.zone) AS zone,
        earlier.locationid IS NULL AS is_new,
        later.locationid IS NOT NULL AND (
            later.borough IS DISTINCT FROM earlier.borough
            OR later.zone IS DISTINCT FROM earlier.zone
        ) AS is_renamed
    FROM zones AS earlier FULL JOIN accepted_updates AS later USING (locationid)
)
SELECT
    pickup.locationid || '-' || dropoff.locationid AS location_id,
    pickup.locationid AS pickup_location_id, dropoff.locationid AS dropoff_location_id,
    pickup.zone AS pickup_zone, pickup.borough AS pickup_borough,
    dropoff.zone AS dropoff_zone, dropoff.borough AS dropoff_borough,
    CASE
        WHEN pickup.is_new OR dropoff.is_new THEN 'inserted'
        WHEN pickup.is_renamed OR dropoff.is_renamed THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM merged AS pickup, merged AS dropoff
