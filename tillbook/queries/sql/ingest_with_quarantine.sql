SELECT feed, file_id, line_no, proc_date, raw_line, cause FROM feed_records WHERE cause IS NOT NULL
