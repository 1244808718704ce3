WITH unplaced AS (
    SELECT point_id, longitude AS x, latitude AS y
    FROM map_points ANTI JOIN place_zones USING (longitude, latitude)
    WHERE isfinite(longitude) AND isfinite(latitude)
),
projected AS (
    SELECT
        *,
        least(1, greatest(0, coalesce(
            ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1))
                / nullif((x2 - x1) ^ 2 + (y2 - y1) ^ 2, 0),
            0
        ))) AS along
    FROM unplaced
    JOIN ring_boxes
        ON x BETWEEN west - 0.011 AND east + 0.011 AND y BETWEEN south - 0.011 AND north + 0.011
    JOIN edges USING (feed_pos, polygon_no, ring_no)
    WHERE polygon_no = 1 AND ring_no = 1
),
tied AS (
    SELECT
        point_id, feed_pos,
        min(sqrt((x - x1 - along * (x2 - x1)) ^ 2 + (y - y1 - along * (y2 - y1)) ^ 2)) AS distance
    FROM projected
    GROUP BY point_id, feed_pos
    HAVING distance <= 0.01
    QUALIFY distance - min(distance) OVER (PARTITION BY point_id) <= 1e-12
),
nearest AS (FROM tied QUALIFY feed_pos = min(feed_pos) OVER (PARTITION BY point_id))
SELECT point_id, feed_pos, zone, if(distance < 1e-12, 0, distance) AS distance_degrees
FROM unplaced LEFT JOIN nearest USING (point_id) LEFT JOIN shape_labels USING (feed_pos)
