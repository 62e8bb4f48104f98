SELECT
    series, number + 1 AS first_missing,
    lead(number) OVER (PARTITION BY series ORDER BY number) - 1 AS last_missing,
    last_missing - number AS n_missing
FROM (
    SELECT DISTINCT
        split_part(id_transaccion, '-', 1) AS series,
        split_part(id_transaccion, '-', 2)::BIGINT AS number
    FROM psa_ventas
    WHERE regexp_full_match(id_transaccion, '[A-Z0-9]+-\d{1,18}')
)
QUALIFY n_missing > 0
