WITH files AS (
    SELECT 'santiago' AS feed, proc_date, file_id FROM ventas_santiago
    UNION SELECT 'buenos_aires', proc_date, file_id FROM ventas_buenos_aires
    UNION SELECT 'lima', proc_date, file_id FROM ventas_lima
), grid AS (
    SELECT DISTINCT proc_date, unnest(['santiago', 'buenos_aires', 'lima']) AS feed FROM files
)
SELECT
    proc_date, feed,
    (SELECT count(*) FROM files f WHERE (f.proc_date, f.feed) = (g.proc_date, g.feed)) AS n_files,
    count(line_no) - count(cause) AS n_records,
    count(cause) AS n_malformed,
    sum(count(cause)) OVER (PARTITION BY proc_date) = 0 AS accepted
FROM grid g LEFT JOIN feed_records USING (proc_date, feed)
GROUP BY proc_date, feed
