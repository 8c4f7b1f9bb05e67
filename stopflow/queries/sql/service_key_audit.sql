SELECT
    service_date,
    code,
    service_key AS day_type,
    code NOT IN ('W', 'S', 'U') AS defaulted,
    service_key = if(isodow(service_date) > 5, dayname(service_date), 'Weekday') AS matches_calendar,
    count(*) AS row_count,
    count(DISTINCT batch_id) AS batches
FROM typed_rows
GROUP BY ALL
