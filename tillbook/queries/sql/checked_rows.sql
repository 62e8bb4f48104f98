-- The contract's verdict on the staging history and, marked as pending, on new deliveries.
WITH stripped AS (
    SELECT
        *,
        lower(regexp_replace(monto_original, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS text
    FROM (
        SELECT *, false AS pending FROM psa_ventas
        UNION ALL BY NAME
        SELECT *, true AS pending FROM accepted_deliveries
    )
), parsed AS (
    SELECT * EXCLUDE (text), CASE
        WHEN regexp_full_match(
            text,
            '[+-]?(inf|infinity|nan|(\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)(e[+-]?\d(_?\d)*)?)'
        ) THEN replace(text, '_', '')::DOUBLE
    END AS monto
    FROM stripped
)
SELECT
    *,
    nullif(concat_ws(
        ' o ',
        if(monto IS NULL, 'Monto no corresponde a un formato numerico valido (float/int)', NULL),
        if(monto <= 0, 'monto menor a cero', NULL),
        if(
            ciudad IN ('Santiago', 'Lima', 'Buenos Aires'),
            NULL,
            'Ciudad no autorizada en contrato regional'
        )
    ), '') AS motivo_rechazo,
    motivo_rechazo IS NULL AS is_valid,
    CASE
        WHEN regexp_full_match(fecha_transaccion, '\d{4}-\d\d-\d\d') AND fecha_transaccion >= '0001'
        THEN try_cast(fecha_transaccion AS DATE)
    END AS sale_date,
    coalesce(id_transaccion, 'None') AS sale_id
FROM parsed
