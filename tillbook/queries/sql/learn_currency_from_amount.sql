WITH model AS (
    SELECT
        moneda_origen AS code, count(*) / sum(count(*)) OVER () AS prior,
        avg(ln(monto)) AS mean, var_pop(ln(monto)) + 1e-9 AS variance
    FROM finite_amounts
    GROUP BY code
), scored AS (
    SELECT proc_date, moneda_origen, (
        SELECT first(code ORDER BY
            pow(ln(monto) - mean, 2) / (2 * variance) + ln(2 * pi() * variance) / 2 - ln(prior),
            code
        )
        FROM model
    ) AS predicted
    FROM finite_amounts
)
SELECT
    proc_date, moneda_origen, predicted, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY proc_date, moneda_origen) AS share
FROM scored
GROUP BY proc_date, moneda_origen, predicted
