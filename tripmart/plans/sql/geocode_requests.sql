SELECT request_id, trip_end, address_key, answer_id, longitude, latitude
FROM request_ends LEFT JOIN answers USING (address_key)
