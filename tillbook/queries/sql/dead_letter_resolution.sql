WITH rejections AS (
    SELECT
        sale_id AS id_transaccion, count(*) AS rejected_rows,
        min(proc_date) AS first_rejected, max(proc_date) AS last_rejected
    FROM checked_history
    WHERE NOT is_valid
    GROUP BY ALL
), resolved AS (
    SELECT r.*, (
        SELECT min(proc_date) FROM checked_history
        WHERE is_valid AND sale_id = r.id_transaccion AND proc_date >= r.first_rejected
    ) AS resolved_on
    FROM rejections r
)
SELECT
    *,
    (coalesce(resolved_on, (SELECT max(proc_date) FROM psa_ventas)) - first_rejected)::INTEGER
        AS days_open
FROM resolved
