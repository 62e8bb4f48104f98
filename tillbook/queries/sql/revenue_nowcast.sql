WITH days AS (
    SELECT ciudad, day AS sale_date, max(day) OVER () - day AS age
    FROM (SELECT day, unnest(['Santiago', 'Lima', 'Buenos Aires']) AS ciudad FROM staged_span)
), sales AS (
    SELECT ciudad, sale_date, age, greatest(first_seen - sale_date, 0) AS delay, monto_usd
    FROM latest_sales JOIN days USING (ciudad, sale_date)
    WHERE isfinite(monto_usd)
), steps AS (
    SELECT
        d.ciudad, d.age,
        count(*) FILTER (delay < d.age) / nullif(count(*) FILTER (delay <= d.age), 0) AS share
    FROM days d JOIN sales s ON s.ciudad = d.ciudad AND s.age >= d.age
    GROUP BY ALL
), totals AS (
    SELECT
        ciudad, sale_date, count(monto_usd) AS n_sales, coalesce(sum(monto_usd), 0) AS revenue_usd,
        (
            SELECT coalesce(product(share), 1) FROM steps t
            WHERE t.ciudad = d.ciudad AND t.age > d.age
        ) AS completeness
    FROM days d LEFT JOIN sales USING (ciudad, sale_date, age)
    GROUP BY d.ciudad, sale_date, d.age
)
SELECT *, revenue_usd / nullif(completeness, 0) AS expected_usd FROM totals
