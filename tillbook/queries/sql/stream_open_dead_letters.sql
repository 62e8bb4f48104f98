SELECT
    sale_id AS id_transaccion, count(*) AS open_rows,
    min(proc_date) AS open_since, max(proc_date) AS last_rejected,
    last_valid IS NOT NULL AS has_older_valid
FROM (
    SELECT *, max(proc_date) FILTER (is_valid) OVER (PARTITION BY sale_id) AS last_valid
    FROM checked_history
)
WHERE last_valid IS NULL OR proc_date > last_valid
GROUP BY ALL
