WITH cells AS (
    SELECT service_date, failed, unnest([
        {field: 'vehicle_number', raw_value: raw.vehicle_number, number: vehicle_number::DOUBLE},
        {field: 'route_number', raw_value: raw.route_number, number: route_number::DOUBLE},
        {field: 'trip_number', raw_value: raw.trip_number, number: trip_number::DOUBLE},
        {field: 'direction', raw_value: raw.direction, number: NULL::DOUBLE},
        {field: 'service_key', raw_value: raw.service_key, number: NULL::DOUBLE},
        {field: 'trip_id', raw_value: raw.trip_id, number: trip_id::DOUBLE},
        {field: 'ons', raw_value: raw.ons, number: ons::DOUBLE},
        {field: 'offs', raw_value: raw.offs, number: offs::DOUBLE},
        {field: 'train', raw_value: raw.train, number: train::DOUBLE},
        {field: 'maximum_speed', raw_value: raw.maximum_speed, number: maximum_speed::DOUBLE}
    ], recursive := true)
    FROM typed_rows
)
SELECT
    service_date,
    field,
    count(*) AS row_count,
    count(*) FILTER (raw_value IS NULL) AS null_count,
    count(*) FILTER (list_contains(failed, field)) AS failed_count,
    count(DISTINCT raw_value) AS distinct_values,
    min(number) AS min_value,
    max(number) AS max_value
FROM cells
GROUP BY ALL
