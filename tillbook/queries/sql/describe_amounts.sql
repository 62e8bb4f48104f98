SELECT
    moneda_origen, count(x) AS n_values, count(*) - count(x) AS n_other,
    avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value
FROM (SELECT *, if(isfinite(monto), monto, NULL) AS x FROM checked_history)
GROUP BY ALL
