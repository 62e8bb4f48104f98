WITH classified AS (
    SELECT *, CASE
        WHEN coalesce(cell, '') IN ('', 'None') THEN 'missing'
        WHEN regexp_full_match(cell, '[+-]?\d{1,18}') THEN 'integer'
        WHEN regexp_full_match(
            lower(cell),
            '[\s\v\x85\pZ]*[+-]?'
            || '(inf|infinity|nan|(\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)(e[+-]?\d(_?\d)*)?)'
            || '[\s\v\x85\pZ]*'
        ) THEN 'decimal'
        WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND cell >= '0001'
            AND try_cast(cell AS DATE) IS NOT NULL THEN 'date'
        ELSE 'text'
    END AS kind
    FROM text_feed_cells
)
SELECT
    feed, proc_date, field,
    count(*) FILTER (kind = 'missing') AS n_missing,
    count(*) FILTER (kind = 'integer') AS n_integer,
    count(*) FILTER (kind = 'decimal') AS n_decimal,
    count(*) FILTER (kind = 'date') AS n_date,
    count(*) FILTER (kind = 'text') AS n_text,
    CASE count(*) - n_missing
        WHEN 0 THEN 'string'
        WHEN n_integer THEN 'bigint'
        WHEN n_integer + n_decimal THEN 'double'
        WHEN n_date THEN 'date'
        ELSE 'string'
    END AS inferred_type,
    CASE
        WHEN 2 * n_integer > count(*) - n_missing THEN 'bigint'
        WHEN 2 * (n_integer + n_decimal) > count(*) - n_missing THEN 'double'
        WHEN 2 * n_date > count(*) - n_missing THEN 'date'
        ELSE 'string'
    END AS likely_type
FROM classified
GROUP BY feed, proc_date, field
