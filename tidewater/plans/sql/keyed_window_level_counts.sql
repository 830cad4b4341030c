WITH spread AS (
  SELECT vc, (ts_ms // 5000 + 1) * 5000 AS window_end_ms FROM readings WHERE vc IS NOT NULL
  UNION ALL
  SELECT vc, (ts_ms // 5000 + 2) * 5000 FROM readings WHERE vc IS NOT NULL
)
SELECT vc, count(*) AS cnt, window_end_ms FROM spread GROUP BY vc, window_end_ms
