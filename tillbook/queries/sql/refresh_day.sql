SELECT
    'gold' AS layer, proc_date, id_transaccion, ciudad, NULL::VARCHAR AS monto_original, monto_usd,
    fecha_compras AS fecha, NULL::VARCHAR AS motivo_rechazo
FROM ranked_sales
WHERE pending AND place = 1
UNION ALL
SELECT
    'errors', proc_date, id_transaccion, ciudad, monto_original, NULL,
    fecha_transaccion, motivo_rechazo
FROM checked_rows
WHERE pending AND NOT is_valid
