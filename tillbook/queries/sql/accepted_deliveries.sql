-- The records of the deliveries that have no malformed line.
SELECT * FROM readable_records
WHERE proc_date NOT IN (SELECT proc_date FROM feed_records WHERE cause IS NOT NULL)
