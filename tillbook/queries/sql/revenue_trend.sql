SELECT
    *,
    sum(revenue_usd) OVER (days ROWS 6 PRECEDING) AS last_7_days_usd,
    sum(revenue_usd) OVER (PARTITION BY ciudad, last_day(sale_date) ORDER BY sale_date)
        AS month_to_date_usd,
    revenue_usd / nullif(lag(revenue_usd, 7) OVER days, 0) AS week_ratio
FROM (
    SELECT ciudad, sale_date, coalesce(revenue_usd, 0) AS revenue_usd
    FROM (
        SELECT unnest(['Santiago', 'Lima', 'Buenos Aires']) AS ciudad, day AS sale_date
        FROM staged_span
    )
    LEFT JOIN daily_city_revenue USING (ciudad, sale_date)
)
WINDOW days AS (PARTITION BY ciudad ORDER BY sale_date)
