-- Santiago's record lines, with their first four fields and why they are malformed, if they are.
SELECT
    proc_date, file_id, line_no, raw_line,
    fields[1] AS id_transaccion, fields[2] AS ciudad, fields[3] AS monto, fields[4] AS fecha,
    CASE
        WHEN regexp_full_match(raw_line, '[ \t]*') THEN 'blank'
        WHEN len(fields) < 4 THEN 'short_row'
    END AS cause
FROM (
    SELECT *, list_transform(
        regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda field: CASE
            WHEN starts_with(field, '"') THEN
                replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
            ELSE field
        END
    ) AS fields
    FROM ventas_santiago
    WHERE line_no <> 1
)
