SELECT
    earlier.proc_date AS earlier_date, later.proc_date AS later_date,
    count(*) AS shared_ids, later_ids, count(*) / later_ids AS share
FROM gold_backfill earlier
JOIN (SELECT *, count(*) OVER (PARTITION BY proc_date) AS later_ids FROM gold_backfill) later
    ON earlier.id_transaccion = later.id_transaccion AND earlier.proc_date < later.proc_date
GROUP BY earlier_date, later_date, later_ids
