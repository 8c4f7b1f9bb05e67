WITH stops AS (
    SELECT route_id, direction, stop_id, count(*) AS visits, sum(ons) AS ons
    FROM clean_stop_events
    WHERE stop_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    route_id,
    direction,
    (row_number() OVER (line ORDER BY ons DESC, stop_id))::INT AS place,
    stop_id,
    visits,
    ons,
    CASE WHEN sum(ons) OVER line > 0 THEN ons / sum(ons) OVER line END AS share
FROM stops
WINDOW line AS (PARTITION BY route_id, direction)
QUALIFY place <= 5
