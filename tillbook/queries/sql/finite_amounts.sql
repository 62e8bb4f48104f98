-- The valid staged rows with a finite amount.
SELECT * FROM checked_history WHERE is_valid AND isfinite(monto)
