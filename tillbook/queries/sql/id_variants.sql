WITH spellings AS (
    SELECT
        *,
        regexp_replace(id_transaccion, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS stripped,
        if(isfinite(monto_usd), monto_usd, 0) AS usd
    FROM latest_sales
)
SELECT
    upper(stripped) AS receipt,
    count(*) AS n_spellings,
    sum(usd) AS counted_usd,
    sum(usd) - first(usd ORDER BY proc_date DESC, fecha_compras, moneda_origen, monto)
        AS surplus_usd
FROM spellings
WHERE regexp_full_match(receipt, '[A-Z0-9]+-\d{1,18}')
GROUP BY receipt
HAVING n_spellings > 1
