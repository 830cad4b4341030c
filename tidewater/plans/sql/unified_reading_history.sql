WITH records AS (
  SELECT string_split(payload, chr(10)) AS parts FROM stream_chunks
), texts AS (
  SELECT 'files' AS path, value AS text FROM reading_lines
  UNION ALL
  SELECT 'gateways', regexp_replace(unnest(parts), chr(13) || '$', '') FROM records
), fields AS (
  SELECT path, string_split(text, ',') AS f FROM texts
), every AS (
  SELECT 'readings' AS path, id, ts_ms, vc FROM readings WHERE vc IS NOT NULL
  UNION ALL
  SELECT path, f[1], try_cast(f[2] AS BIGINT), try_cast(f[3] AS INTEGER) FROM fields
  WHERE len(f) >= 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND try_cast(f[2] AS BIGINT) IS NOT NULL AND try_cast(f[3] AS INTEGER) IS NOT NULL
)
SELECT id, ts_ms, vc, count(*) FILTER (path = 'readings') AS from_readings, count(*) FILTER (path = 'files') AS from_files,
  count(*) FILTER (path = 'gateways') AS from_gateways
FROM every GROUP BY id, ts_ms, vc
