SELECT * FROM gold_backfill WHERE proc_date = (SELECT max(proc_date) FROM psa_ventas)
