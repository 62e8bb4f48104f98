-- Buenos Aires' lines, with their four fields as text and why they are malformed, if they are.
SELECT
    proc_date, file_id, line_no, raw_line,
    doc ->> 'tx_id' AS tx_id,
    doc ->> 'sucursal' AS sucursal,
    CASE json_type(doc, 'total')
        WHEN 'DOUBLE' THEN (doc ->> 'total')::DOUBLE::VARCHAR
        WHEN 'BOOLEAN' THEN if((doc ->> 'total') = 'true', 'True', 'False')
        ELSE doc ->> 'total'
    END AS total,
    doc ->> 'timestamp' AS "timestamp",
    CASE
        WHEN regexp_full_match(raw_line, '[ \t]*') THEN 'blank'
        WHEN doc IS NULL THEN 'not_object'
        WHEN NOT list_has_all(json_keys(doc), ['tx_id', 'sucursal', 'total', 'timestamp'])
            THEN 'missing_key'
        WHEN NOT list_has_all(
            ['VARCHAR', 'NULL'], json_type(doc, ['tx_id', 'sucursal', 'timestamp'])
        ) THEN 'wrong_type'
    END AS cause
FROM buenos_aires_objects
