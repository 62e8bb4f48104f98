SELECT
    moneda_origen, column_name,
    regexp_replace(regexp_replace(cell, '[\pL\pM]+', 'A', 'g'), '\p{Nd}+', '9', 'g') AS shape,
    sum(n_cells)::BIGINT AS n_rows, min(cell) AS example
FROM value_counts
GROUP BY ALL
