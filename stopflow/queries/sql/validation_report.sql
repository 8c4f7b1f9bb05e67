WITH failures AS (
    SELECT batch_id, seq, field, to_json(raw) ->> field AS raw_value
    FROM first_rows, unnest(failed) AS failing(field)
), causes AS (
    SELECT batch_id, field, count(*) AS bad_rows, min(seq) AS first_seq, first(raw_value ORDER BY seq) AS bad_value
    FROM failures
    GROUP BY ALL
)
SELECT
    causes.*,
    CASE
        WHEN regexp_full_match(coalesce(bad_value, ''), '[ \t-\r]*') THEN 'missing'
        WHEN number IS NULL THEN 'not_a_number'
        WHEN field = 'direction' THEN 'not_0_or_1'
        ELSE 'not_an_id'
    END AS reason,
    row_number() OVER (PARTITION BY batch_id ORDER BY list_position([
        'vehicle_number', 'route_number', 'trip_number', 'direction', 'trip_id',
        'ons', 'offs', 'train', 'maximum_speed'
    ], field)) = 1 AS first_cause
FROM causes
LEFT JOIN text_conversions ON raw = bad_value
