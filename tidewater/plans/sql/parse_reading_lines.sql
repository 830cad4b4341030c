WITH p AS (SELECT line_id, string_split(value, ',') AS f FROM reading_lines)
SELECT line_id, f[1] AS id, try_cast(f[2] AS BIGINT) AS ts_ms, try_cast(f[3] AS INTEGER) AS vc
FROM p
WHERE len(f) >= 3
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
  AND try_cast(f[2] AS BIGINT) IS NOT NULL AND try_cast(f[3] AS INTEGER) IS NOT NULL
