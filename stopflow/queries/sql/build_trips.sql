SELECT batch_id, trip_id, route_number AS route_id, vehicle_number AS vehicle_id, service_key, direction
FROM batch_gate
QUALIFY row_number() OVER (PARTITION BY batch_id, trip_id ORDER BY seq) = 1
