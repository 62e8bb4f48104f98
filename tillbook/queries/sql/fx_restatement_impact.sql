WITH totals AS (
    SELECT proc_date, moneda_origen, count(*) AS n_sales, sum(monto) AS local_total
    FROM surviving_sales
    WHERE isfinite(monto)
    GROUP BY ALL
)
SELECT
    totals.*, earlier.factor_usd AS factor_then, latest.factor_usd AS factor_now,
    local_total * factor_then AS usd_then, local_total * factor_now AS usd_now
FROM totals
ASOF LEFT JOIN dated_rates earlier ON moneda_origen = codigo_moneda AND proc_date >= rate_date
LEFT JOIN latest_rates latest USING (moneda_origen)
