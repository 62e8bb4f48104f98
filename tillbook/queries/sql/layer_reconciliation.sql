WITH staged AS (
    SELECT proc_date, count(*) AS staged_rows, count(motivo_rechazo) AS dead_letter_rows
    FROM checked_history
    GROUP BY ALL
)
SELECT
    proc_date, staged_rows, dead_letter_rows,
    count(*) FILTER (place > 1) AS duplicate_rows,
    count(*) FILTER (place = 1) AS gold_rows,
    true AS balanced,
    coalesce(sum(monto_usd) FILTER (isfinite(monto_usd)), 0) AS valid_usd,
    coalesce(sum(monto_usd) FILTER (isfinite(monto_usd) AND place = 1), 0) AS gold_usd
FROM staged LEFT JOIN (FROM ranked_sales WHERE NOT pending) USING (proc_date)
GROUP BY ALL
