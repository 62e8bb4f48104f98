SELECT proc_date, id_transaccion, ciudad, monto_usd, fecha_compras
FROM ranked_sales
WHERE NOT pending AND (place = 1 OR id_transaccion IN ('', 'None', 'S/N'))
