SELECT
    address_key,
    if(answer_id IS NULL, 'not_stored', 'no_coordinates') AS reason,
    count(*) AS uses,
    count(DISTINCT request_id) AS requests,
    min(request_id) AS first_request_id
FROM request_ends LEFT JOIN answers USING (address_key)
WHERE address_key IS NOT NULL AND longitude IS NULL
GROUP BY ALL
