SELECT
    proc_date, moneda_origen, count(*) AS staged_rows,
    count(*) FILTER (monto IS NULL) AS not_numeric,
    count(*) FILTER (monto <= 0) AS not_positive,
    count(*) FILTER (motivo_rechazo LIKE '%Ciudad%') AS bad_city,
    count(*) FILTER (motivo_rechazo LIKE '% o Ciudad%') AS two_reasons,
    count(motivo_rechazo) AS rejected_rows,
    rejected_rows / staged_rows AS reject_rate
FROM checked_history
GROUP BY proc_date, moneda_origen
