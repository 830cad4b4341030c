WITH w AS (
  SELECT (ts_ms // 5000) * 5000 + 5000 AS window_end_ms, sum(cnt) AS cnt, sum(value) AS value
  FROM measurements GROUP BY ts_ms // 5000
), t AS (
  SELECT window_end_ms,
         CAST(sum(cnt) OVER (ORDER BY window_end_ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_cnt,
         sum(value) OVER (ORDER BY window_end_ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_value
  FROM w
)
SELECT window_end_ms, total_cnt, total_value FROM t WHERE total_cnt > 10000
