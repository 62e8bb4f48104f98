-- Every field of every well-formed record of the two text feeds.
SELECT
    'santiago' AS feed, proc_date, unnest([1, 2, 3, 4]) AS column_no,
    unnest(['id_transaccion', 'ciudad', 'monto', 'fecha']) AS field,
    unnest([id_transaccion, ciudad, monto, fecha]) AS cell
FROM santiago_lines
WHERE cause IS NULL
UNION ALL
SELECT
    'buenos_aires', proc_date, unnest([1, 2, 3, 4]),
    unnest(['tx_id', 'sucursal', 'total', 'timestamp']),
    unnest([tx_id, sucursal, total, "timestamp"])
FROM buenos_aires_lines
WHERE cause IS NULL
