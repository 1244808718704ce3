WITH RECURSIVE direct AS (
    SELECT zone_a, zone_b, avg(trip_duration_minutes) AS direct_minutes
    FROM facts
    WHERE trip_duration_minutes > 0 AND zone_a < zone_b
    GROUP BY zone_a, zone_b
),
links (origin, destination, minutes) AS (
    FROM direct UNION ALL SELECT zone_b, zone_a, direct_minutes FROM direct
),
quickest (origin, destination, minutes) USING KEY (origin, destination) AS (
    FROM links
    UNION ALL
    SELECT chain.origin, links.destination, min(chain.minutes + links.minutes)
    FROM quickest AS chain
    JOIN links ON links.origin = chain.destination
    LEFT JOIN recurring.quickest AS known
        ON known.origin = chain.origin AND known.destination = links.destination
    WHERE chain.minutes + links.minutes < coalesce(known.minutes, 'infinity'::DOUBLE)
    GROUP BY chain.origin, links.destination
)
SELECT a.locationid AS zone_a, b.locationid AS zone_b, direct_minutes, minutes AS chained_minutes
FROM zones AS a
JOIN zones AS b ON a.locationid < b.locationid
LEFT JOIN direct ON direct.zone_a = a.locationid AND direct.zone_b = b.locationid
LEFT JOIN quickest ON origin = a.locationid AND destination = b.locationid
