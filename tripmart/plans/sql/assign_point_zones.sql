SELECT point_id, feed_pos, zone, zone_id
FROM map_points LEFT JOIN place_zones USING (longitude, latitude)
