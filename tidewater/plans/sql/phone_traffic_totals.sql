WITH f AS (SELECT string_split(value, chr(9)) AS f FROM traffic_lines),
valid AS (
  SELECT f[2] AS phone, CAST(f[-3] AS BIGINT) AS up, CAST(f[-2] AS BIGINT) AS down
  FROM f
  WHERE len(f) >= 7 AND f[2] <> '' AND regexp_full_match(f[-3], '[0-9]{1,12}') AND regexp_full_match(f[-2], '[0-9]{1,12}')
)
SELECT phone, count(*) AS requests, CAST(sum(up) AS BIGINT) AS bytes_up, CAST(sum(down) AS BIGINT) AS bytes_down,
       CAST(sum(up + down) AS BIGINT) AS bytes_total
FROM valid GROUP BY phone
