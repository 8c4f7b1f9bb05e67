WITH variants AS (
    SELECT trip_id, route_id, vehicle_id, service_key, direction, count(*) AS copies
    FROM stored_trips
    WHERE trip_id > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (copies), (sum(copies) OVER (PARTITION BY trip_id))::BIGINT AS merged_rows
FROM variants
QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY
        (route_id IS NULL)::INT + (vehicle_id IS NULL)::INT + (service_key IS NULL)::INT + (direction IS NULL)::INT,
        copies DESC,
        route_id NULLS LAST, vehicle_id NULLS LAST, service_key NULLS LAST, direction NULLS LAST
) = 1
