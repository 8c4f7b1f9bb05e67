-- Each distinct text of the export that is a number, with its value, and its id if it is exactly whole.
WITH texts AS (
    SELECT DISTINCT unnest([
        vehicle_number, route_number, trip_number, direction, trip_id, ons, offs, train, maximum_speed,
        stop_id, sched_time, arrive_time, leave_time
    ]) AS raw
    FROM stop_rows
), parts AS (
    SELECT raw, unnest(regexp_extract(
        raw,
        '^[ \t\n\v\f\r]*([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?[ \t\n\v\f\r]*$',
        ['sign', 'whole', 'fraction', 'exponent']
    ))
    FROM texts
), numbers AS (
    SELECT
        raw,
        sign,
        coalesce(nullif(exponent, ''), '0') AS power,
        TRY_CAST(sign || '0' || whole || '.' || fraction || '0e' || power AS DOUBLE) AS number,
        trim(whole || fraction, '0') AS digits,
        TRY_CAST(power AS HUGEINT) + length(whole) - length(rtrim(whole || fraction, '0')) AS zeros
    FROM parts
    WHERE whole || fraction <> ''
)
SELECT
    raw,
    number,
    CASE
        WHEN digits = '' THEN 0
        WHEN zeros BETWEEN 0 AND 19 THEN TRY_CAST(sign || digits || repeat('0', zeros::INT) AS BIGINT)
    END AS id
FROM numbers
WHERE isfinite(number)
