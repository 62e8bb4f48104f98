SELECT
    proc_date, id_transaccion, ciudad, printf('%.3f', monto * factor_usd)::DOUBLE AS monto_usd,
    fecha_compras, rate_date, factor_usd
FROM surviving_sales
ASOF JOIN dated_rates ON moneda_origen = codigo_moneda AND proc_date >= rate_date
