-- Each currency's last listed factor in each copy of the rate file.
SELECT codigo_moneda, valid_from AS rate_date, arg_max(factor_usd, line_no) AS factor_usd
FROM tipo_cambio_versiones
GROUP BY ALL
