SELECT
    'santiago' AS feed, proc_date,
    regexp_replace(coalesce(id_transaccion, ''), '[\r\n]', ' ', 'g') AS id_transaccion,
    regexp_replace(coalesce(ciudad, ''), '[\r\n]', ' ', 'g') AS ciudad,
    regexp_replace(monto_original, '[\r\n]', ' ', 'g') AS amount_text,
    NULL::DOUBLE AS amount_number,
    regexp_replace(coalesce(fecha_transaccion, ''), '[\r\n]', ' ', 'g') AS fecha
FROM psa_ventas
WHERE moneda_origen = 'CLP'
UNION ALL
SELECT 'lima', proc_date, id_transaccion, ciudad, NULL, monto, fecha_transaccion
FROM checked_history
WHERE moneda_origen = 'PEN'
UNION ALL
SELECT
    'buenos_aires', proc_date, id_transaccion, ciudad,
    if(isfinite(monto), NULL, monto_original), if(isfinite(monto), monto, NULL), fecha_transaccion
FROM checked_history
WHERE moneda_origen = 'ARS'
