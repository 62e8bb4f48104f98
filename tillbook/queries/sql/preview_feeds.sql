SELECT
    feed,
    (row_number() OVER (PARTITION BY feed ORDER BY proc_date, file_id, line_no))::INTEGER
        AS record_no,
    id_transaccion, ciudad, monto_original, moneda_origen, fecha_transaccion
FROM feed_records
WHERE cause IS NULL
QUALIFY record_no <= 10
