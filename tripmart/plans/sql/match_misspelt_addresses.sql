-- levenshtein counts bytes, up to four per character, so it only narrows the pairs down.
WITH unknown_keys AS (
    SELECT DISTINCT address_key, lower(address_key) AS typed
    FROM request_ends ANTI JOIN answers USING (address_key)
    WHERE address_key IS NOT NULL
),
stored_keys AS (
    SELECT address_key AS matched_key, lower(address_key) AS known, answer_id FROM answers
),
near AS MATERIALIZED (
    FROM unknown_keys
    JOIN stored_keys ON length(typed) BETWEEN length(known) - 1 AND length(known) + 1
    WHERE levenshtein(typed, known) <= 4
),
matches AS (
    SELECT address_key, matched_key, answer_id, (typed <> known)::INT AS edits
    FROM near
    WHERE len(list_filter(
        generate_series(0, length(typed)),
        lambda same: left(typed, same) = left(known, same) AND (
            substr(typed, same + 2) IN (substr(known, same + 1), substr(known, same + 2))
            OR substr(typed, same + 1) = substr(known, same + 2)
        )
    )) > 0
)
SELECT
    address_key, count(matched_key) OVER (PARTITION BY address_key) AS candidates,
    matched_key, answer_id, edits
FROM unknown_keys LEFT JOIN matches USING (address_key)
QUALIFY row_number() OVER (PARTITION BY address_key ORDER BY edits, answer_id DESC) = 1
