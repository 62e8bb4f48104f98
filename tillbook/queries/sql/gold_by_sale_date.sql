SELECT id_transaccion, sale_date, ciudad, monto_usd, proc_date
FROM latest_sales
WHERE isfinite(monto_usd) AND sale_date IS NOT NULL
