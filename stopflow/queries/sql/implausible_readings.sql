WITH quartiles AS (
    SELECT route_id, quantile_disc(maximum_speed, 0.25) AS q1, quantile_disc(maximum_speed, 0.75) AS q3
    FROM clean_stop_events
    GROUP BY ALL
), readings AS (
    SELECT *, unnest(['ons', 'offs', 'maximum_speed']) AS field, unnest([ons, offs, maximum_speed]) AS reading
    FROM clean_stop_events
    JOIN quartiles USING (route_id)
)
SELECT
    service_date, vehicle_id, trip_id, stop_no, field, route_id, reading,
    CASE
        WHEN reading < 0 THEN 'negative'
        WHEN field <> 'maximum_speed' THEN if(reading <> floor(reading), 'fraction', NULL)
        WHEN reading NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1) THEN 'outlier'
    END AS reason
FROM readings
WHERE reason IS NOT NULL
