WITH s AS (SELECT chunk_id, string_split(payload, chr(10)) AS parts FROM stream_chunks),
k AS (SELECT chunk_id, CASE WHEN parts[len(parts)] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS parts FROM s),
e AS (SELECT chunk_id, parts, unnest(generate_series(1, len(parts))) AS i FROM k)
SELECT chunk_id, CAST(i - 1 AS INTEGER) AS pos, regexp_replace(parts[i], chr(13) || '$', '') AS record FROM e
