SELECT
    request_id,
    CASE WHEN pickup_time SIMILAR TO '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?'
        THEN hour(try_cast(pickup_time AS TIME)) + minute(try_cast(pickup_time AS TIME)) / 60
    END AS hours_since_midnight
FROM trip_requests
