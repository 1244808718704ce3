WITH known AS (SELECT locationid FROM zones UNION SELECT locationid FROM accepted_updates)
SELECT
    source_month, pulocationid, dolocationid, count(*) AS trips,
    coalesce(sum(try_cast(total_amount AS DECIMAL(18, 2))), 0)::DECIMAL(28, 2) AS revenue,
    (pulocationid IN (FROM known) AND dolocationid IN (FROM known)) IS TRUE AS released
FROM screened
WHERE reason = 'unknown_zone'
GROUP BY source_month, pulocationid, dolocationid
