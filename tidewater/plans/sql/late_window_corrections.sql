WITH m AS (
  SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS closed FROM readings
), spread AS (
  SELECT vc, closed, (ts_ms // 5000 + k) * 5000 AS window_end_ms FROM m, (VALUES (1), (2)) AS s(k) WHERE vc IS NOT NULL
), counts AS (
  SELECT window_end_ms, vc, count(*) AS cnt, count(*) FILTER (closed IS NULL OR window_end_ms > closed) AS on_time
  FROM spread GROUP BY window_end_ms, vc
), corrected AS (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, vc) AS rnk FROM counts
), published AS (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY on_time DESC, vc) AS rnk FROM counts WHERE on_time > 0
)
SELECT c.window_end_ms, CAST(c.rnk AS INTEGER) AS rank, p.vc AS old_vc, p.on_time AS old_cnt, c.vc, c.cnt
FROM corrected c LEFT JOIN published p USING (window_end_ms, rnk)
WHERE c.rnk <= 2 AND (p.vc IS DISTINCT FROM c.vc OR p.on_time IS DISTINCT FROM c.cnt)
