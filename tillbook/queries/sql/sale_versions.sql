-- Each id's first Gold row and every later one that changes a value.
SELECT
    id_transaccion, (row_number() OVER history)::INTEGER AS version_no,
    ciudad, monto_usd, fecha_compras,
    proc_date AS valid_from, lead(proc_date) OVER history AS valid_to, sale_date
FROM (
    FROM surviving_sales
    QUALIFY (ciudad, monto_usd, fecha_compras) IS DISTINCT FROM
        lag((ciudad, monto_usd, fecha_compras))
        OVER (PARTITION BY id_transaccion ORDER BY proc_date)
)
WINDOW history AS (PARTITION BY id_transaccion ORDER BY proc_date)
