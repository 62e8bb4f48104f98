-- Every day from the first to the last processing date.
SELECT unnest(generate_series(min(proc_date), max(proc_date), INTERVAL 1 DAY))::DATE AS day
FROM psa_ventas
