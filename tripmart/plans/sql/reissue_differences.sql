SELECT
    * EXCLUDE (reason, reissued),
    count(*) FILTER (NOT reissued) AS copies_before,
    count(*) FILTER (reissued) AS copies_after
FROM editions
WHERE source_month IN (SELECT source_month FROM reissued_trips)
GROUP BY ALL
HAVING copies_before <> copies_after
