WITH spread AS (
  SELECT vc, (ts_ms // 5000 + 1) * 5000 AS window_end_ms FROM readings WHERE vc IS NOT NULL
  UNION ALL
  SELECT vc, (ts_ms // 5000 + 2) * 5000 FROM readings WHERE vc IS NOT NULL
), counts AS (
  SELECT window_end_ms, vc, count(*) AS cnt FROM spread GROUP BY window_end_ms, vc
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, vc ASC) AS rnk FROM counts
)
SELECT window_end_ms, CAST(rnk AS INTEGER) AS rank, vc, cnt FROM ranked WHERE rnk <= 2
