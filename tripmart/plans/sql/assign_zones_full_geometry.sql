WITH containing_polygons AS (
    SELECT x AS longitude, y AS latitude, feed_pos
    FROM ring_tests
    GROUP BY x, y, feed_pos, polygon_no
    HAVING bool_or(ring_no = 1 AND inside) AND NOT bool_or(ring_no > 1 AND (inside OR on_border))
),
exact AS (
    FROM (
        SELECT longitude, latitude, min(feed_pos) AS feed_pos FROM containing_polygons GROUP BY ALL
    )
    JOIN shape_labels USING (feed_pos)
)
SELECT
    point_id, exact.feed_pos, exact.zone, place_zones.feed_pos AS outer_ring_feed_pos,
    exact.feed_pos IS DISTINCT FROM place_zones.feed_pos AS differs
FROM map_points
LEFT JOIN exact USING (longitude, latitude)
LEFT JOIN place_zones USING (longitude, latitude)
