SELECT
    proc_date, sale_date, ciudad,
    count(*) FILTER (added) AS n_added,
    count(*) FILTER (NOT added) AS n_removed,
    coalesce(sum(monto_usd) FILTER (added), 0) AS added_usd,
    coalesce(sum(monto_usd) FILTER (NOT added), 0) AS removed_usd
FROM (
    SELECT *, valid_from AS proc_date, true AS added FROM sale_versions
    UNION ALL
    SELECT *, valid_to, false FROM sale_versions WHERE valid_to IS NOT NULL
)
WHERE isfinite(monto_usd) AND sale_date IS NOT NULL
GROUP BY ALL
