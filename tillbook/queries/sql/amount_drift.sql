WITH deliveries AS (
    SELECT
        moneda_origen, proc_date, count(*) AS n_values,
        lag(proc_date) OVER (PARTITION BY moneda_origen ORDER BY proc_date) AS previous_date
    FROM finite_amounts
    GROUP BY moneda_origen, proc_date
), pooled AS (
    SELECT d.*, monto, (a.proc_date = d.proc_date)::INTEGER AS own
    FROM deliveries d
    JOIN finite_amounts a
        ON a.moneda_origen = d.moneda_origen AND a.proc_date IN (d.proc_date, d.previous_date)
), differences AS (
    SELECT
        *,
        sum(own) OVER so_far / n_values
            - sum(1 - own) OVER so_far / nullif(sum(1 - own) OVER pair, 0) AS difference
    FROM pooled
    WINDOW pair AS (PARTITION BY moneda_origen, proc_date),
        so_far AS (PARTITION BY moneda_origen, proc_date ORDER BY monto)
)
SELECT moneda_origen, proc_date, n_values, previous_date, max(abs(difference)) AS distance
FROM differences
GROUP BY ALL
