SELECT proc_date, id_transaccion, ciudad, monto_usd, fecha_compras
FROM ranked_sales
WHERE NOT pending
