WITH delays AS (
    SELECT route_id, service_key, sched_time // 3600 AS sched_hour, arrive_time - sched_time AS delay
    FROM clean_stop_events
)
SELECT
    route_id,
    service_key,
    sched_hour,
    count(*) AS arrivals,
    count(*) FILTER (delay < -60) AS early,
    count(*) FILTER (delay BETWEEN -60 AND 300) AS on_time,
    count(*) FILTER (delay > 300) AS late,
    avg(delay) AS mean_delay,
    list(delay ORDER BY delay)[(count(*) * 9 + 9) // 10] AS p90_delay
FROM delays
WHERE delay IS NOT NULL
GROUP BY route_id, service_key, sched_hour
