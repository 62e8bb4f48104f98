SELECT
    feed, field AS column_name, column_no, 'string' AS data_type, count(*) AS n_rows,
    count(cell) FILTER (feed <> 'santiago' OR cell <> '') AS non_null
FROM text_feed_cells
GROUP BY ALL
UNION ALL
SELECT
    'lima', unnest(['transaction_id', 'city', 'local_value', 'sales_date']), unnest([1, 2, 3, 4]),
    unnest(['string', 'string', 'double', 'string']), count(*),
    unnest([
        count(transaction_id), count(city),
        count(*) FILTER (NOT isnan(local_value)), count(sales_date)
    ])
FROM ventas_lima
