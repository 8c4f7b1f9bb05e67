WITH daily AS (
    SELECT route_id, service_date, count(*) AS runs, count(DISTINCT vehicle_id) AS vehicles, sum(ons) AS ons
    FROM trip_ridership
    GROUP BY ALL
)
SELECT
    today.*,
    sum(other.ons) FILTER (today.service_date - other.service_date BETWEEN 0 AND 6) AS ons_7_days,
    sum(other.ons) FILTER (today.service_date - other.service_date = 7) AS ons_week_before
FROM daily today
JOIN daily other USING (route_id)
GROUP BY ALL
