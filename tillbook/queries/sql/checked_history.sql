-- The contract's verdict on each row of the staging history.
SELECT * EXCLUDE (pending) FROM checked_rows WHERE NOT pending
