SELECT
    batch_id, seq, vehicle_number, route_number, trip_number, direction, service_key, trip_id,
    ons, offs, train, maximum_speed
FROM first_rows
QUALIFY max(len(failed)) OVER (PARTITION BY batch_id) = 0
