WITH totals AS (
    SELECT
        coalesce(month, 'ALL') AS sale_month, coalesce(ciudad, 'ALL') AS ciudad,
        count(*) AS n_sales, sum(monto_usd) AS revenue_usd
    FROM (SELECT *, left(sale_date::VARCHAR, 7) AS month FROM gold_by_sale_date)
    GROUP BY CUBE (month, ciudad)
    HAVING count(*) > 0
)
SELECT part.*, part.revenue_usd / nullif(whole.revenue_usd, 0) AS city_share
FROM totals part JOIN totals whole ON whole.sale_month = part.sale_month AND whole.ciudad = 'ALL'
