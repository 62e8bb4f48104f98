-- The well-formed records of all deliveries.
SELECT proc_date, id_transaccion, ciudad, monto_original, moneda_origen, fecha_transaccion
FROM feed_records
WHERE cause IS NULL
