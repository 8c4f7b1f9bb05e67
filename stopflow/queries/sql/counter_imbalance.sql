WITH daily AS (
    SELECT vehicle_id, service_date, sum(ons) AS boarded, sum(offs) AS alighted
    FROM clean_stop_events
    GROUP BY ALL
)
SELECT
    vehicle_id,
    count(*) AS days,
    sum(boarded) AS ons,
    sum(alighted) AS offs,
    CASE WHEN ons + offs > 0 THEN (ons - offs) / (ons + offs) END AS imbalance,
    count(*) FILTER (boarded + alighted > 0 AND abs(boarded - alighted) / (boarded + alighted) > 0.1) AS bad_days,
    bad_days * 2 > days AS suspect
FROM daily
GROUP BY vehicle_id
