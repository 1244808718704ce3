-- Views that the other statements in this folder build on.
WITH tokens AS (
    -- Whole values that stand for "no value" in the zone list.
    SELECT unnest([
        '', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null', 'None',
        'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ]) AS token
),
zones AS (
    SELECT
        locationid,
        CASE WHEN borough NOT IN (FROM tokens) THEN borough END AS borough,
        CASE WHEN zone NOT IN (FROM tokens) THEN zone END AS zone
    FROM zone_lookup
),
accepted_updates AS (
    SELECT
        locationid,
        CASE WHEN borough NOT IN (FROM tokens) THEN borough END AS borough,
        CASE WHEN zone NOT IN (FROM tokens) THEN zone END AS zone
    FROM zone_updates
    WHERE locationid IS NOT NULL
        AND coalesce(length(borough), 0) <= 255 AND coalesce(length(zone), 0) <= 255
    QUALIFY update_id = max(update_id) OVER (PARTITION BY locationid)
),
editions AS (
    SELECT
        *,
        CASE
            WHEN fare_amount < 0 OR extra < 0 OR mta_tax < 0 OR tip_amount < 0 OR tolls_amount < 0
                OR improvement_surcharge < 0 OR total_amount < 0 THEN 'negative_amount'
            WHEN lpep_pickup_datetime IS NULL THEN 'no_pickup_time'
            WHEN date_diff('month', lpep_pickup_datetime, source_month) <> 0 THEN 'outside_month'
            WHEN (pulocationid IN (SELECT locationid FROM zone_lookup)
                AND dolocationid IN (SELECT locationid FROM zone_lookup)) IS NOT TRUE
                THEN 'unknown_zone'
        END AS reason
    FROM (
        SELECT *, false AS reissued FROM raw_trips UNION ALL SELECT *, true FROM reissued_trips
    )
),
screened AS (SELECT * EXCLUDE (reissued) FROM editions WHERE NOT reissued),
clean_editions AS (
    SELECT
        source_month,
        strftime(lpep_pickup_datetime, '%Y-%m-%d-')
            || coalesce(strftime(lpep_dropoff_datetime, '%Y-%m-%d'), 'NaT') AS datetime_id,
        coalesce(pulocationid::VARCHAR, 'nan') || '-'
            || coalesce(dolocationid::VARCHAR, 'nan') AS location_id,
        if(vendorid IN (1, 2), vendorid, 99)::INT AS vendor_id,
        if(payment_type IN (1, 2, 3, 4, 5, 6), payment_type, 99)::INT AS payment_type,
        if(ratecodeid IN (1, 2, 3, 4, 5, 6), ratecodeid, 99)::INT AS ratecode_id,
        if(trip_type IN (1, 2), trip_type, 99)::INT AS trip_type,
        lpep_pickup_datetime AS pickup_datetime,
        pickup_datetime::DATE AS pickup_date,
        year(pickup_datetime)::INT AS pickup_year,
        month(pickup_datetime)::INT AS pickup_month,
        strftime(pickup_datetime, '%H:%M:%S.%f') AS pickup_time,
        lpep_dropoff_datetime AS dropoff_datetime,
        dropoff_datetime::DATE AS dropoff_date,
        year(dropoff_datetime)::INT AS dropoff_year,
        month(dropoff_datetime)::INT AS dropoff_month,
        strftime(dropoff_datetime, '%H:%M:%S.%f') AS dropoff_time,
        (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS trip_duration_minutes,
        store_and_fwd_flag, passenger_count, trip_distance,
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
        pulocationid, dolocationid, reason, reissued
    FROM editions
    WHERE reason IS NULL OR reason = 'unknown_zone'
),
clean AS (SELECT * EXCLUDE (reissued) FROM clean_editions WHERE NOT reissued),
fact_editions AS (
    SELECT
        * REPLACE (
            try_cast(fare_amount AS DECIMAL(18, 2)) AS fare_amount,
            try_cast(extra AS DECIMAL(18, 2)) AS extra,
            try_cast(mta_tax AS DECIMAL(18, 2)) AS mta_tax,
            try_cast(tip_amount AS DECIMAL(18, 2)) AS tip_amount,
            try_cast(tolls_amount AS DECIMAL(18, 2)) AS tolls_amount,
            try_cast(improvement_surcharge AS DECIMAL(18, 2)) AS improvement_surcharge,
            try_cast(total_amount AS DECIMAL(18, 2)) AS total_amount,
            try_cast(round(passenger_count) AS INT) AS passenger_count,
            if(isfinite(trip_distance), trip_distance, NULL) AS trip_distance,
            if(length(store_and_fwd_flag) <= 255, store_and_fwd_flag, NULL) AS store_and_fwd_flag
        ),
        least(pulocationid, dolocationid) AS zone_a,
        greatest(pulocationid, dolocationid) AS zone_b
    FROM clean_editions
    WHERE reason IS NULL
),
facts AS (FROM fact_editions WHERE NOT reissued),
facts_after_reissue AS (
    FROM fact_editions
    WHERE reissued OR source_month NOT IN (SELECT source_month FROM reissued_trips)
),
fact_rows AS (
    SELECT
        source_month, datetime_id, location_id, vendor_id, payment_type, ratecode_id, trip_type,
        store_and_fwd_flag, total_amount, extra, mta_tax, improvement_surcharge, tip_amount,
        tolls_amount, fare_amount, trip_duration_minutes, trip_distance, passenger_count,
        pickup_time, dropoff_time
    FROM facts
),
named_facts AS (
    SELECT
        facts.*,
        pickup.borough AS pickup_borough, pickup.zone AS pickup_zone,
        dropoff.borough AS dropoff_borough, dropoff.zone AS dropoff_zone
    FROM facts
    JOIN zones AS pickup ON pickup.locationid = pulocationid
    JOIN zones AS dropoff ON dropoff.locationid = dolocationid
),
file_totals AS (
    SELECT
        source_month,
        count(datetime_id) AS facts,
        count(DISTINCT datetime_id) AS date_pairs,
        coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
    FROM (SELECT DISTINCT source_month FROM raw_trips) LEFT JOIN facts USING (source_month)
    GROUP BY source_month
),
route_means AS (
    SELECT
        zone_a, zone_b, count(*) AS trips,
        avg(trip_duration_minutes) AS avg_duration, avg(total_amount) AS avg_price
    FROM facts
    GROUP BY zone_a, zone_b
),
stored_members (table_name, key_name, key_value, row_id) AS (
    SELECT 'datetime_dim', 'datetime_id', datetime_id, row_id FROM stored_datetime_dim
    UNION ALL SELECT 'location_dim', 'location_id', location_id, row_id FROM stored_location_dim
    UNION ALL SELECT 'vendor_dim', 'vendor_id', vendor_id::TEXT, row_id FROM stored_vendor_dim
    UNION ALL
    SELECT 'ratecode_dim', 'ratecode_id', ratecode_id::TEXT, row_id FROM stored_ratecode_dim
    UNION ALL
    SELECT 'payment_dim', 'payment_type', payment_type::TEXT, row_id FROM stored_payment_dim
    UNION ALL SELECT 'trip_dim', 'trip_type', trip_type::TEXT, row_id FROM stored_trip_dim
),
stored_references AS (
    UNPIVOT (
        SELECT row_id, COLUMNS('^(datetime|location|vendor|ratecode)_id|_type$')::TEXT
        FROM stored_trip_fact
    ) ON COLUMNS(* EXCLUDE (row_id)) INTO NAME key_name VALUE key_value
),
request_ends AS (
    SELECT request_id, trip_end, translate(address, ' ,', '+') AS address_key
    FROM (
        SELECT request_id, 'pickup' AS trip_end, pickup_address AS address FROM trip_requests
        UNION ALL SELECT request_id, 'dropoff', dropoff_address FROM trip_requests
    )
),
first_candidates AS (
    SELECT
        translate(address, ' ,', '+') AS address_key,
        answer_id,
        json_extract(if(json_valid(response), response, NULL), '$.addresses[0]') AS candidate,
        json_type(candidate, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND json_type(candidate, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AS usable
    FROM gazetteer
    WHERE address IS NOT NULL
    QUALIFY answer_id = max(answer_id) OVER (PARTITION BY address_key)
),
answers AS (
    SELECT
        address_key,
        answer_id,
        if(usable, json_extract(candidate, '$.longitude'), NULL)::DOUBLE AS longitude,
        if(usable, json_extract(candidate, '$.latitude'), NULL)::DOUBLE AS latitude
    FROM first_candidates
),
shape_labels AS (
    SELECT
        feed_pos,
        zone,
        if(location_id SIMILAR TO '[0-9]+', try_cast(location_id AS BIGINT), NULL) AS own_id,
        if(zone IS NULL, NULL, first_value(own_id) OVER namesakes) AS zone_id,
        zone IS NOT NULL AND row_number() OVER namesakes = 1 AS first_of_name
    FROM zone_shapes
    WINDOW namesakes AS (PARTITION BY zone ORDER BY feed_pos)
),
rings AS (
    SELECT
        *,
        list_transform(vertices, lambda vertex: vertex[1]) AS xs,
        list_transform(vertices, lambda vertex: vertex[2]) AS ys
    FROM (
        SELECT
            feed_pos, polygon_no, generate_subscripts(part, 1) AS ring_no, unnest(part) AS vertices
        FROM (
            SELECT
                feed_pos,
                generate_subscripts(the_geom.coordinates, 1) AS polygon_no,
                unnest(the_geom.coordinates) AS part
            FROM zone_shapes
        )
    )
    WHERE len(vertices) >= 3
        AND len(list_filter(vertices, lambda v: isfinite(v[1]) AND isfinite(v[2]))) = len(vertices)
),
edges AS (
    SELECT
        feed_pos, polygon_no, ring_no,
        unnest(xs) AS x1, unnest(xs[2:] || xs[:1]) AS x2,
        unnest(ys) AS y1, unnest(ys[2:] || ys[:1]) AS y2
    FROM rings
),
ring_boxes AS (
    SELECT
        feed_pos, polygon_no, ring_no,
        list_min(xs) AS west, list_max(xs) AS east, list_min(ys) AS south, list_max(ys) AS north
    FROM rings
),
places AS (
    SELECT longitude AS x, latitude AS y FROM map_points
    UNION SELECT longitude, latitude FROM answers
),
-- Every edge of every ring whose box holds the place is tested, along a ray to the north.
ring_tests AS (
    SELECT
        x, y, feed_pos, polygon_no, ring_no,
        bool_or(
            (x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
            AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
            AND y BETWEEN least(y1, y2) AND greatest(y1, y2)
        ) AS on_border,
        count(*) FILTER (
            (x1 <= x) <> (x2 <= x) AND (y2 - y1) * (x - x1) / (x2 - x1) > y - y1
        ) % 2 = 1 AND NOT on_border AS inside
    FROM places
    JOIN ring_boxes ON x BETWEEN west AND east AND y BETWEEN south AND north
    JOIN edges USING (feed_pos, polygon_no, ring_no)
    GROUP BY x, y, feed_pos, polygon_no, ring_no
),
place_zones AS (
    SELECT x AS longitude, y AS latitude, feed_pos, zone, zone_id
    FROM (
        SELECT x, y, min(feed_pos) AS feed_pos
        FROM ring_tests
        WHERE inside AND polygon_no = 1 AND ring_no = 1
        GROUP BY x, y
    )
    JOIN shape_labels USING (feed_pos)
),
address_zones AS (
    SELECT address_key, answer_id, longitude, latitude, zone, zone_id
    FROM answers LEFT JOIN place_zones USING (longitude, latitude)
),
estimates AS (
    SELECT
        request_id, pickup.zone AS pickup_zone, dropoff.zone AS dropoff_zone, pickup_time,
        avg_duration, avg_price,
        CASE
            WHEN pickup.longitude IS NULL OR dropoff.longitude IS NULL THEN 'no_geocode'
            WHEN pickup.zone_id IS NULL OR dropoff.zone_id IS NULL THEN 'no_zone'
            WHEN trips IS NULL THEN 'no_history'
            ELSE 'ok'
        END AS status,
        zone_a, zone_b, trips
    FROM trip_requests
    LEFT JOIN address_zones AS pickup ON pickup.address_key = translate(pickup_address, ' ,', '+')
    LEFT JOIN address_zones AS dropoff
        ON dropoff.address_key = translate(dropoff_address, ' ,', '+')
    LEFT JOIN route_means
        ON zone_a = if(pickup.zone_id < dropoff.zone_id, pickup.zone_id, dropoff.zone_id)
        AND zone_b = if(pickup.zone_id < dropoff.zone_id, dropoff.zone_id, pickup.zone_id)
)
