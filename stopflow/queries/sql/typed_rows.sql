-- Every row of the export with its fields converted, and the raw row beside them.
WITH converted AS (
    SELECT
        r AS raw,
        r.batch_id,
        r.seq,
        r.service_date,
        upper(regexp_replace(coalesce(r.service_key, ''), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')) AS code,
        (SELECT id FROM text_conversions c WHERE c.raw = r.vehicle_number) AS vehicle_number,
        (SELECT id FROM text_conversions c WHERE c.raw = r.route_number) AS route_number,
        (SELECT number FROM text_conversions c WHERE c.raw = r.trip_number) AS trip_number,
        (SELECT id FROM text_conversions c WHERE c.raw = r.trip_id) AS trip_id,
        (SELECT number FROM text_conversions c WHERE c.raw = r.ons) AS ons,
        (SELECT number FROM text_conversions c WHERE c.raw = r.offs) AS offs,
        (SELECT number FROM text_conversions c WHERE c.raw = r.train) AS train,
        (SELECT number FROM text_conversions c WHERE c.raw = r.maximum_speed) AS maximum_speed,
        (SELECT id FROM text_conversions c WHERE c.raw = r.stop_id AND id > 0) AS stop_id,
        (SELECT id FROM text_conversions c WHERE c.raw = r.sched_time AND id > 0) AS sched_time,
        (SELECT id FROM text_conversions c WHERE c.raw = r.arrive_time AND id > 0) AS arrive_time,
        (SELECT id FROM text_conversions c WHERE c.raw = r.leave_time AND id > 0) AS leave_time,
        CASE (SELECT number FROM text_conversions c WHERE c.raw = r.direction)
            WHEN 0 THEN 'Out' WHEN 1 THEN 'Back'
        END AS direction
    FROM stop_rows r
)
SELECT
    *,
    CASE code WHEN 'S' THEN 'Saturday' WHEN 'U' THEN 'Sunday' ELSE 'Weekday' END AS service_key,
    list_filter([
        if(vehicle_number IS NULL, 'vehicle_number', NULL),
        if(route_number IS NULL, 'route_number', NULL),
        if(trip_number IS NULL, 'trip_number', NULL),
        if(direction IS NULL, 'direction', NULL),
        if(trip_id IS NULL, 'trip_id', NULL),
        if(ons IS NULL, 'ons', NULL),
        if(offs IS NULL, 'offs', NULL),
        if(train IS NULL, 'train', NULL),
        if(maximum_speed IS NULL, 'maximum_speed', NULL)
    ], lambda field: field IS NOT NULL) AS failed
FROM converted
