SELECT line_id, CAST(NULL AS BLOB) AS key, encode(value) AS value FROM text_lines
