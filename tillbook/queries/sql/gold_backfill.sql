SELECT proc_date, id_transaccion, ciudad, monto_usd, fecha_compras FROM surviving_sales
