SELECT
    time_bucket(INTERVAL 10 MINUTE, try_cast(left(ingestado_at, 19) AS TIMESTAMP)) AS window_start,
    moneda_origen, count(*) AS n_rows, count(motivo_rechazo) AS rejected_rows,
    rejected_rows / n_rows AS reject_rate
FROM checked_history
WHERE window_start IS NOT NULL AND regexp_full_match(
    ingestado_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?\+00:00'
)
GROUP BY window_start, moneda_origen
