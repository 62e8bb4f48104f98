-- The survivor of each date and id in the staging history.
SELECT * FROM ranked_sales WHERE NOT pending AND place = 1
