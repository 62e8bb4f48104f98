SELECT
    ciudad, sale_date,
    (row_number() OVER (
        PARTITION BY ciudad, sale_date ORDER BY monto_usd DESC, id_transaccion
    ))::INTEGER AS sale_rank,
    id_transaccion, monto_usd
FROM gold_by_sale_date
QUALIFY sale_rank <= 10
