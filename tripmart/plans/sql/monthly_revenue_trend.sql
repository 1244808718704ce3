WITH calendar AS (
    SELECT
        zone_id,
        unnest(generate_series(
            (SELECT min(source_month) FROM facts), (SELECT max(source_month) FROM facts),
            INTERVAL 1 MONTH
        ))::DATE AS trip_month
    FROM (SELECT DISTINCT pulocationid AS zone_id FROM facts)
),
series AS (
    SELECT
        zone_id, trip_month, count(datetime_id) AS trips,
        coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
    FROM calendar LEFT JOIN facts ON pulocationid = zone_id AND source_month = trip_month
    GROUP BY zone_id, trip_month
)
SELECT
    this.*,
    (this.revenue - month_ago.revenue)::DOUBLE / nullif(month_ago.revenue, 0) AS month_growth,
    (this.revenue - year_ago.revenue)::DOUBLE / nullif(year_ago.revenue, 0) AS year_growth,
    (sum(this.revenue) OVER (
        PARTITION BY this.zone_id, year(this.trip_month) ORDER BY this.trip_month
    ))::DECIMAL(28, 2) AS year_to_date
FROM series AS this
LEFT JOIN series AS month_ago
    ON month_ago.zone_id = this.zone_id
    AND month_ago.trip_month = this.trip_month - INTERVAL 1 MONTH
LEFT JOIN series AS year_ago
    ON year_ago.zone_id = this.zone_id AND year_ago.trip_month = this.trip_month - INTERVAL 1 YEAR
