SELECT
    pickup.locationid || '-' || dropoff.locationid AS location_id,
    pickup.locationid AS pickup_location_id, dropoff.locationid AS dropoff_location_id,
    pickup.zone AS pickup_zone, pickup.borough AS pickup_borough,
    dropoff.zone AS dropoff_zone, dropoff.borough AS dropoff_borough
FROM zones AS pickup, zones AS dropoff
