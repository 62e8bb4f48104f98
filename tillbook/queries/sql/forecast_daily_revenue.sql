WITH points AS (
    SELECT
        ciudad, sale_date,
        sale_date - DATE '1970-01-01' AS x, ln(1 + greatest(revenue_usd, 0)) AS y
    FROM revenue_trend
), centred AS (
    SELECT *, x - avg(x) OVER weekday AS dx, y - avg(y) OVER weekday AS dy
    FROM points
    WINDOW weekday AS (PARTITION BY ciudad, dayofweek(sale_date))
)
SELECT
    ciudad, sale_date + 7 AS forecast_date, (count(*) OVER city)::INTEGER AS n_days,
    exp(y - dy + (dx + 7) * sum(dx * dy) OVER city / sum(dx * dx) OVER city) - 1 AS forecast_usd
FROM centred
WINDOW city AS (PARTITION BY ciudad)
QUALIFY n_days >= 14 AND forecast_date > max(sale_date) OVER city
