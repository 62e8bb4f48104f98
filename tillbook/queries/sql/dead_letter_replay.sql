WITH repaired AS (
    SELECT
        proc_date, sale_id AS id_transaccion, monto, moneda_origen,
        coalesce(fecha_transaccion, 'None') AS fecha_compras,
        CASE spelling
            WHEN 'santiago' THEN 'Santiago'
            WHEN 'lima' THEN 'Lima'
            WHEN 'buenos aires' THEN 'Buenos Aires'
        END AS ciudad
    FROM folded_cities
    WHERE NOT is_valid AND monto > 0
)
SELECT
    proc_date, id_transaccion, ciudad, printf('%.3f', monto * factor_usd)::DOUBLE AS monto_usd,
    fecha_compras
FROM repaired
ANTI JOIN gold_backfill USING (proc_date, id_transaccion)
LEFT JOIN latest_rates USING (moneda_origen)
WHERE ciudad IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY proc_date, id_transaccion ORDER BY fecha_compras, moneda_origen, monto, ciudad
)
