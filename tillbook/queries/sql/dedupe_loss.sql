SELECT
    dropped.proc_date, dropped.moneda_origen,
    CASE
        WHEN id_transaccion IN ('', 'None', 'S/N') THEN 'placeholder_id'
        WHEN dropped.moneda_origen <> kept.moneda_origen THEN 'other_feed'
        WHEN (dropped.ciudad, dropped.monto, dropped.fecha_compras)
            = (kept.ciudad, kept.monto, kept.fecha_compras) THEN 'exact_copy'
        ELSE 'conflicting'
    END AS cause,
    count(*) AS dropped_rows,
    coalesce(sum(dropped.monto_usd) FILTER (isfinite(dropped.monto_usd)), 0) AS dropped_usd
FROM ranked_sales dropped JOIN surviving_sales kept USING (pending, proc_date, id_transaccion)
WHERE dropped.place > 1
GROUP BY ALL
