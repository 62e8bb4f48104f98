-- How often each value occurs in each staged text column, per feed.
SELECT moneda_origen, column_name, cell, count(cell) AS n, count(*) AS n_cells
FROM (
    SELECT
        moneda_origen,
        unnest(['id_transaccion', 'ciudad', 'monto_original', 'fecha_transaccion']) AS column_name,
        unnest([id_transaccion, ciudad, monto_original, fecha_transaccion]) AS cell
    FROM psa_ventas
)
GROUP BY ALL
