SELECT
    min(proc_date) AS proc_date,
    id_transaccion, ciudad, monto_original, moneda_origen, fecha_transaccion,
    coalesce(id_transaccion IN (SELECT id_transaccion FROM psa_ventas), false) AS known_id
FROM readable_records r
WHERE NOT EXISTS (
    FROM psa_ventas p
    WHERE p.id_transaccion IS NOT DISTINCT FROM r.id_transaccion
        AND p.ciudad IS NOT DISTINCT FROM r.ciudad
        AND p.monto_original = r.monto_original
        AND p.moneda_origen = r.moneda_origen
        AND p.fecha_transaccion IS NOT DISTINCT FROM r.fecha_transaccion
)
GROUP BY id_transaccion, ciudad, monto_original, moneda_origen, fecha_transaccion
