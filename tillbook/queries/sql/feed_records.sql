-- Every record of the three feeds in staging form, malformed lines included.
SELECT
    'santiago' AS feed, proc_date, file_id, line_no, raw_line, cause,
    id_transaccion, ciudad, monto AS monto_original, 'CLP' AS moneda_origen,
    fecha AS fecha_transaccion
FROM santiago_lines
UNION ALL
SELECT
    'buenos_aires', proc_date, file_id, line_no, raw_line, cause,
    tx_id, sucursal, coalesce(total, 'None'), 'ARS', "timestamp"
FROM buenos_aires_lines
UNION ALL
SELECT
    'lima', proc_date, file_id, row_no, NULL, NULL,
    coalesce(transaction_id, 'None'), coalesce(city, 'None'),
    coalesce(if(isnan(local_value), 'nan', local_value::VARCHAR), 'None'), 'PEN',
    coalesce(sales_date, 'None')
FROM ventas_lima
