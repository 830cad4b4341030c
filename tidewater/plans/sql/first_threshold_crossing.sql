WITH r AS (
  SELECT cnt AS key_cnt, seq, cnt,
         CAST(sum(cnt) OVER w AS BIGINT) AS total_cnt, min(ts_ms) OVER w AS earliest_ts_ms, sum(value) OVER w AS total_value
  FROM measurements
  WINDOW w AS (PARTITION BY cnt ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT key_cnt, seq, total_cnt, earliest_ts_ms, total_value FROM r WHERE total_cnt > 1000 AND total_cnt - cnt <= 1000
