WITH members AS (
    SELECT
        proc_date, n_objects, unnest(json_keys(doc)) AS json_key,
        unnest(json_type(doc, '$.*')) AS kind
    FROM (
        SELECT *, count(*) OVER (PARTITION BY proc_date) AS n_objects
        FROM buenos_aires_objects
        WHERE doc IS NOT NULL
    )
), typed AS (
    SELECT *, CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS value_type
    FROM members
)
SELECT
    proc_date, json_key, value_type, count(*) AS n_lines, count(*) / n_objects AS share,
    min(proc_date) OVER (PARTITION BY json_key, value_type) AS first_seen,
    json_key IN ('tx_id', 'sucursal', 'total', 'timestamp') AS required
FROM typed
GROUP BY proc_date, json_key, value_type, n_objects
