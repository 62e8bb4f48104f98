SELECT
    proc_date, id_transaccion, ciudad, monto_original, moneda_origen, fecha_transaccion,
    ingestado_at, motivo_rechazo
FROM checked_history
WHERE NOT is_valid
