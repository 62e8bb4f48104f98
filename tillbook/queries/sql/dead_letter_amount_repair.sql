WITH bare AS (
    SELECT
        *,
        '(' || moneda_origen || if(moneda_origen = 'PEN', '|S/\.?)', '|\$)') AS signs,
        regexp_replace(
            trim(replace(monto_original, chr(160), ' ')),
            '^' || signs || ' ?| ?' || signs || '$', '', 'g'
        ) AS text
    FROM checked_history
    WHERE monto IS NULL AND moneda_origen IN ('CLP', 'PEN', 'ARS')
), repaired AS (
    SELECT *, CASE
        WHEN regexp_full_match(text, '-?([1-9]\d{0,2}([. ]\d{3})+|\d+)(,\d\d?)?')
        THEN replace(regexp_replace(text, '[. ]', '', 'g'), ',', '.')::DOUBLE
        WHEN regexp_full_match(text, '-?([1-9]\d{0,2}([, ]\d{3})+|\d+)(\.\d\d?)?')
        THEN regexp_replace(text, '[, ]', '', 'g')::DOUBLE
    END AS amount
    FROM bare
)
SELECT
    proc_date, id_transaccion, moneda_origen, monto_original, amount AS monto,
    printf('%.3f', amount * factor_usd)::DOUBLE AS monto_usd,
    nullif(concat_ws(
        ' o ',
        if(amount <= 0, 'monto menor a cero', NULL),
        nullif(split_part(motivo_rechazo, ' o ', 2), '')
    ), '') AS remaining_reason
FROM repaired LEFT JOIN latest_rates USING (moneda_origen)
WHERE amount IS NOT NULL
