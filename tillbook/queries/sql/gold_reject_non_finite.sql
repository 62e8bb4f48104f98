SELECT proc_date, id_transaccion, ciudad, monto_usd, fecha_compras
FROM ranked_sales
WHERE NOT pending AND isfinite(monto)
QUALIFY place = min(place) OVER (PARTITION BY proc_date, id_transaccion)
