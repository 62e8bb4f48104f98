SELECT
    proc_date, id_transaccion, ciudad, monto_original, moneda_origen, fecha_transaccion,
    monto, is_valid, motivo_rechazo
FROM checked_history
