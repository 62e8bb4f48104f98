WITH codes AS (
    SELECT
        code AS codigo_moneda,
        (SELECT count(*) FROM tipo_cambio t WHERE t.codigo_moneda = code) AS rate_lines,
        (SELECT r.factor_usd FROM latest_rates r WHERE r.moneda_origen = code) AS factor_usd,
        (SELECT count(*) FROM psa_ventas WHERE moneda_origen = code) AS staged_rows,
        (SELECT count(*) FROM checked_history WHERE moneda_origen = code AND is_valid) AS valid_rows
    FROM (SELECT codigo_moneda AS code FROM tipo_cambio UNION SELECT moneda_origen FROM psa_ventas)
)
SELECT *, if(valid_rows = 0, 'unused', if(rate_lines = 0, 'missing', 'ok')) AS status FROM codes
