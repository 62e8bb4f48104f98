SELECT
    moneda_origen, column_name, sum(n)::BIGINT AS n_values, count(cell) AS n_unique,
    first(cell ORDER BY n DESC, cell DESC) AS top_value, max(n) AS top_count
FROM value_counts
GROUP BY ALL
