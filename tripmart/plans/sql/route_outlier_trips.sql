WITH measured AS (
    SELECT
        *,
        epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) AS micros,
        (total_amount::DECIMAL(28, 2) * 100)::BIGINT AS cents
    FROM facts
),
medians AS (
    SELECT
        zone_a, zone_b,
        if(count(micros) >= 5, median(micros), NULL) AS median_micros,
        if(count(cents) >= 5, median(cents), NULL) AS median_cents
    FROM measured
    GROUP BY zone_a, zone_b
)
SELECT
    zone_a, zone_b, pickup_datetime, trip_duration_minutes AS duration_minutes, total_amount,
    median_micros / 6e7 AS median_duration, median_cents / 100 AS median_price
FROM measured JOIN medians USING (zone_a, zone_b)
WHERE (median_micros > 0 AND micros > 3 * median_micros)
    OR (median_cents > 0 AND cents > 3 * median_cents)
