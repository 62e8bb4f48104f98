-- Valid rows in dollars. The survivor of each date and id has place 1.
SELECT
    pending, proc_date, sale_id AS id_transaccion, ciudad, monto, moneda_origen, sale_date,
    coalesce(fecha_transaccion, 'None') AS fecha_compras,
    printf('%.3f', monto * factor_usd)::DOUBLE AS monto_usd,
    count(*) OVER (PARTITION BY pending, proc_date, sale_id) AS copies,
    row_number() OVER (
        PARTITION BY pending, proc_date, sale_id
        ORDER BY coalesce(fecha_transaccion, 'None'), moneda_origen, monto, ciudad
    ) AS place
FROM checked_rows LEFT JOIN latest_rates USING (moneda_origen)
WHERE is_valid
