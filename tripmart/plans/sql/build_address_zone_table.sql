SELECT address_key, answer_id, longitude, latitude, zone, zone_id FROM address_zones
