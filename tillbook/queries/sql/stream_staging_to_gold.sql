SELECT * FROM gold_backfill
