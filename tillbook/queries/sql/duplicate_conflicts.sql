SELECT
    proc_date, id_transaccion, count(*) AS copies,
    count(DISTINCT (ciudad, monto, moneda_origen, fecha_compras)) AS n_versions,
    count(DISTINCT moneda_origen) AS n_currencies,
    count(DISTINCT monto) AS n_amounts,
    count(DISTINCT fecha_compras) AS n_dates
FROM ranked_sales
WHERE NOT pending
GROUP BY ALL
HAVING n_versions > 1
