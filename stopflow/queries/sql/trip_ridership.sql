WITH loaded AS (
    SELECT *, sum(ons - offs) OVER (PARTITION BY service_date, vehicle_id, trip_id ORDER BY stop_no) AS aboard
    FROM clean_stop_events
)
SELECT
    service_date,
    vehicle_id,
    trip_id,
    arg_min(route_id, stop_no) AS route_id,
    arg_min(direction, stop_no) AS direction,
    arg_min(service_key, stop_no) AS service_key,
    min(sched_time) AS start_time,
    count(*) AS stops,
    arg_min(ons, stop_no) AS first_stop_ons,
    sum(ons) AS ons,
    sum(offs) AS offs,
    max(aboard) AS peak_load,
    max(maximum_speed) AS top_speed
FROM loaded
GROUP BY service_date, vehicle_id, trip_id
