SELECT
    moneda_origen, count(x) AS n_dates, count(*) - count(x) AS n_other,
    min(sale_date) AS first_date, max(sale_date) AS last_date, avg(x) AS mean_day,
    quantile_cont(x, 0.25) AS q1_day, quantile_cont(x, 0.5) AS median_day,
    quantile_cont(x, 0.75) AS q3_day
FROM (SELECT *, (sale_date - DATE '1970-01-01')::DOUBLE AS x FROM checked_history)
GROUP BY ALL
