SELECT
    proc_date, id_transaccion, ciudad, monto AS monto_original, moneda_origen,
    fecha_compras AS fecha_transaccion, copies
FROM surviving_sales
