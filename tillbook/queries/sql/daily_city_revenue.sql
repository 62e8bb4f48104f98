SELECT
    sale_date, ciudad, count(*) AS n_sales,
    sum(monto_usd) AS revenue_usd, avg(monto_usd) AS avg_usd, max(monto_usd) AS max_usd
FROM gold_by_sale_date
GROUP BY ALL
