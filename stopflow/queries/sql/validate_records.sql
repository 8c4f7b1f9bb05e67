SELECT
    batch_id, seq, vehicle_number, route_number, trip_number, direction, service_key, trip_id,
    ons, offs, train, maximum_speed, failed
FROM typed_rows
