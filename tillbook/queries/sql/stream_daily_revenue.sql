SELECT sale_date, ciudad, n_sales, revenue_usd FROM daily_city_revenue
