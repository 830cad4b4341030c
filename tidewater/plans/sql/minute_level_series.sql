WITH r AS (SELECT id, ts_ms, seq, vc FROM readings WHERE vc IS NOT NULL AND vc <> 65535),
ends AS (
  SELECT DISTINCT id, (ts_ms // 60000 + k) * 60000 AS e, ts_ms, seq, vc FROM r, range(1, 62) AS g(k)
)
SELECT id, e AS minute_end_ms, arg_max(vc, (ts_ms, seq)) AS vc, e - max(ts_ms) AS age_ms,
  count(*) FILTER (WHERE ts_ms >= e - 60000) AS readings
FROM ends WHERE ts_ms >= e - 3600000 AND ts_ms < e GROUP BY id, e
