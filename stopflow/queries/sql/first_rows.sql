-- The first row of each trip_id text in each batch.
SELECT *
FROM typed_rows
QUALIFY row_number() OVER (PARTITION BY batch_id, raw.trip_id ORDER BY seq) = 1
