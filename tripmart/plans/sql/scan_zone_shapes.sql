SELECT
    row_number() OVER (ORDER BY feed_pos) - 1 AS feed_index, own_id AS zone_id, zone,
    vertices AS outer_ring
FROM shape_labels LEFT JOIN (FROM rings WHERE polygon_no = 1 AND ring_no = 1) USING (feed_pos)
