WITH real AS (
  SELECT * FROM readings WHERE vc <> 65535
  QUALIFY row_number() OVER (PARTITION BY id, ts_ms, vc ORDER BY seq) = 1
), near AS (
  SELECT id, ts_ms, seq, vc, lead(ts_ms) OVER w AS next_ms,
         row_number() OVER w - row_number() OVER (PARTITION BY id, vc > 5 ORDER BY ts_ms, seq) AS run
  FROM real WINDOW w AS (PARTITION BY id ORDER BY ts_ms, seq)
)
SELECT id, arg_min(seq, (ts_ms, seq)) AS first_seq, min(ts_ms) AS start_ms, max(ts_ms) AS last_ms,
       CASE WHEN bool_or(next_ms IS NULL) THEN NULL ELSE max(next_ms) END AS over_ms,
       count(*) AS readings, max(vc) AS peak_vc
FROM near WHERE vc > 5 GROUP BY id, run
