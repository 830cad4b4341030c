WITH r AS (SELECT *, row_number() OVER (ORDER BY seq) - 1 AS rk FROM measurements),
p AS (
  SELECT rk // 10 AS window_no, CAST(sum(cnt) AS BIGINT) AS cnt, min(ts_ms) AS ts_ms, sum(value) AS value
  FROM r GROUP BY rk // 10 HAVING count(*) = 10
), t AS (
  SELECT cnt AS key_cnt, cnt, CAST(sum(cnt) OVER w AS BIGINT) AS total_cnt, min(ts_ms) OVER w AS earliest_ts_ms, sum(value) OVER w AS total_value
  FROM p WINDOW w AS (PARTITION BY cnt ORDER BY window_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT key_cnt, total_cnt, earliest_ts_ms, total_value FROM t WHERE total_cnt > 1000 AND total_cnt - cnt <= 1000
