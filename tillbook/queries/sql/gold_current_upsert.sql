SELECT
    id_transaccion, ciudad, monto_usd, fecha_compras,
    first_seen AS first_proc_date, proc_date AS last_proc_date
FROM latest_sales
