SELECT
    grouping(route_id, service_key, direction)::INT AS rolled_up,
    route_id,
    service_key,
    direction,
    count(DISTINCT trip_id) AS trips,
    count(DISTINCT vehicle_id) AS vehicles
FROM stored_trips
WHERE trip_id > 0
GROUP BY CUBE (route_id, service_key, direction)
HAVING count(*) > 0
