SELECT
    moneda_origen, (proc_date - sale_date)::INTEGER AS lag_days, count(*) AS n_rows,
    sum(count(*)) OVER (PARTITION BY moneda_origen ORDER BY lag_days)
        / sum(count(*)) OVER (PARTITION BY moneda_origen) AS cumulative_share
FROM checked_history
WHERE sale_date IS NOT NULL
GROUP BY moneda_origen, lag_days
