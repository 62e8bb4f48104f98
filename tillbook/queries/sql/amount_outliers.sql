WITH quartiles AS (
    SELECT moneda_origen, quantile_cont(monto, 0.25) AS q1, quantile_cont(monto, 0.75) AS q3
    FROM finite_amounts
    GROUP BY ALL
)
SELECT proc_date, id_transaccion, ciudad, moneda_origen, monto, q3 + 3 * (q3 - q1) AS upper_fence
FROM finite_amounts JOIN quartiles USING (moneda_origen)
WHERE monto - upper_fence > 0.000001
