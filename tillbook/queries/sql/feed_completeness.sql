WITH volumes AS (
    SELECT proc_date, moneda_origen, count(ingestado_at) AS n_rows
    FROM (SELECT day AS proc_date, unnest(['CLP', 'PEN', 'ARS']) AS moneda_origen FROM staged_span)
    LEFT JOIN psa_ventas USING (proc_date, moneda_origen)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN proc_date NOT IN (SELECT proc_date FROM psa_ventas) THEN 'no_run'
        WHEN n_rows = 0 THEN 'no_feed'
        ELSE 'ok'
    END AS status,
    median(nullif(n_rows, 0)) OVER (
        PARTITION BY moneda_origen ORDER BY proc_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS usual_rows,
    n_rows / usual_rows AS volume_ratio
FROM volumes
