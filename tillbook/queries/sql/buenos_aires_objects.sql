-- Buenos Aires' lines, with their JSON if they are an object.
SELECT
    *,
    CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line END AS doc
FROM ventas_buenos_aires
