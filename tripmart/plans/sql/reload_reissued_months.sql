SELECT
    source_month,
    action,
    coalesce(any_value(file_totals.facts), 0) AS facts_before,
    count(datetime_id) AS facts_after,
    count(DISTINCT datetime_id) AS date_pairs_after,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue_after
FROM (
    SELECT
        source_month,
        if(bool_and(reissued), 'added', if(bool_or(reissued), 'replaced', 'kept')) AS action
    FROM editions
    GROUP BY source_month
)
LEFT JOIN file_totals USING (source_month)
LEFT JOIN facts_after_reissue USING (source_month)
GROUP BY source_month, action
