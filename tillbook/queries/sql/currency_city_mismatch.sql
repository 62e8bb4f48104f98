SELECT
    proc_date, id_transaccion, ciudad, sale.moneda_origen, moneda_ciudad, monto,
    monto * by_feed.factor_usd AS usd_by_feed, monto * by_city.factor_usd AS usd_by_city
FROM finite_amounts sale
JOIN city_currencies USING (ciudad)
LEFT JOIN latest_rates by_feed ON by_feed.moneda_origen = sale.moneda_origen
LEFT JOIN latest_rates by_city ON by_city.moneda_origen = moneda_ciudad
WHERE sale.moneda_origen <> moneda_ciudad
