-- Each id's survivor of the last date that delivered it.
SELECT *, min(proc_date) OVER (PARTITION BY id_transaccion) AS first_seen
FROM surviving_sales
QUALIFY proc_date = max(proc_date) OVER (PARTITION BY id_transaccion)
