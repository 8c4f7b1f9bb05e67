SELECT
    trip_id,
    count(*) AS stored_rows,
    count(DISTINCT (route_id, vehicle_id, service_key, direction)) AS variants,
    list_filter([
        if(count(DISTINCT [route_id]) > 1, 'route_id', NULL),
        if(count(DISTINCT [vehicle_id]) > 1, 'vehicle_id', NULL),
        if(count(DISTINCT [service_key]) > 1, 'service_key', NULL),
        if(count(DISTINCT [direction]) > 1, 'direction', NULL)
    ], lambda name: name IS NOT NULL) AS differing
FROM stored_trips
GROUP BY trip_id
HAVING count(*) > 1
