SELECT array_to_string(list_transform(
    [trip_id::TEXT, route_id::TEXT, vehicle_id::TEXT, service_key, direction],
    lambda field: if(regexp_matches(field, '[\t\n\r"]'), '"' || replace(field, '"', '""') || '"', coalesce(field, ''))
), chr(9)) AS line
FROM stored_trips
