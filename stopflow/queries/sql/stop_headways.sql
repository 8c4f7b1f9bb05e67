WITH arrivals AS (
    SELECT service_date, route_id, direction, stop_id, vehicle_id, trip_id, min(arrive_time) AS arrived
    FROM clean_stop_events
    WHERE stop_id IS NOT NULL AND arrive_time IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT
        *,
        arrived - lag(arrived) OVER (PARTITION BY service_date, route_id, direction, stop_id ORDER BY arrived) AS gap
    FROM arrivals
)
SELECT
    route_id,
    direction,
    stop_id,
    count(*) AS headways,
    avg(gap) AS mean_headway,
    max(gap) AS max_headway,
    count(*) FILTER (gap < 120) AS bunched
FROM gaps
WHERE gap IS NOT NULL
GROUP BY ALL
