SELECT
    proc_date, id_transaccion,
    CASE WHEN a.ciudad IS NULL THEN 'added' WHEN b.ciudad IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    a.ciudad AS old_ciudad, a.monto_usd AS old_monto_usd, a.fecha_compras AS old_fecha_compras,
    b.ciudad AS new_ciudad, b.monto_usd AS new_monto_usd, b.fecha_compras AS new_fecha_compras
FROM gold_backfill a FULL JOIN gold_reject_non_finite b USING (proc_date, id_transaccion)
WHERE (a.ciudad, a.monto_usd, a.fecha_compras)
    IS DISTINCT FROM (b.ciudad, b.monto_usd, b.fecha_compras)
