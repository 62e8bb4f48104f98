-- Each currency's last listed factor.
SELECT codigo_moneda AS moneda_origen, arg_max(factor_usd, line_no) AS factor_usd
FROM tipo_cambio
GROUP BY ALL
