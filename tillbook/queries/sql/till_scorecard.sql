SELECT
    series,
    count(*) AS n_rows,
    count(*) FILTER (NOT is_valid) AS rejected_rows,
    count(*) FILTER (sale_date < proc_date) AS late_rows,
    count(DISTINCT number) AS receipts,
    max(number) - min(number) + 1 - receipts AS missing_receipts,
    max(proc_date) AS last_seen,
    ((SELECT max(proc_date) FROM psa_ventas) - max(proc_date))::INT AS days_silent
FROM (
    SELECT *, split_part(sale_id, '-', 1) AS series, split_part(sale_id, '-', 2)::BIGINT AS number
    FROM checked_history
    WHERE regexp_full_match(sale_id, '[A-Z0-9]+-\d{1,18}')
)
GROUP BY series
