WITH RECURSIVE backfilled AS (FROM facts WHERE source_month <= DATE '2023-12-01'),
runs (run_no, target_month) AS (
    SELECT 1, coalesce(max(source_month) + INTERVAL 1 MONTH, DATE '2015-01-01')::DATE
    FROM backfilled
    UNION ALL
    SELECT run_no + 1, (target_month + INTERVAL 1 MONTH)::DATE
    FROM runs JOIN file_totals ON source_month = target_month
    WHERE file_totals.facts > 0
)
SELECT
    run_no,
    target_month,
    CASE WHEN file.facts > 0 THEN 'loaded' WHEN file.facts = 0 THEN 'no_facts' ELSE 'no_file' END
        AS outcome,
    coalesce(file.facts, 0) AS facts_added,
    coalesce(date_pairs, 0) AS date_pairs_added,
    ((SELECT count(*) FROM backfilled) + sum(facts_added) OVER (ORDER BY run_no))::BIGINT
        AS facts_total
FROM runs LEFT JOIN file_totals AS file ON source_month = target_month
