SELECT
    proc_date, id_transaccion, ciudad, monto_usd, fecha_compras,
    if(year(day) BETWEEN 1 AND 9999, day, NULL) AS sale_date
FROM (
    SELECT *, try_strptime(
        regexp_replace(fecha_compras, '[T ]\d\d:\d\d(:\d\d)?\s*$', ''),
        ['%Y-%m-%d', '%d/%m/%Y', '%Y%m%d']
    )::DATE AS day
    FROM latest_sales
    WHERE isfinite(monto_usd) AND sale_date IS NULL
)
