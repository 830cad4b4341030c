SELECT seq, id, ts_ms, vc, prev_vc
FROM (
  SELECT seq, id, ts_ms, vc, coalesce(lag(vc) OVER (PARTITION BY id ORDER BY seq), 0) AS prev_vc
  FROM readings WHERE vc IS NOT NULL
)
WHERE abs(CAST(vc AS BIGINT) - prev_vc) > 10
