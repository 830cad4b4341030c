WITH r AS (
  SELECT seq,
         CAST(sum(cnt) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_cnt,
         sum(value) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_value
  FROM measurements
)
SELECT seq, total_cnt, total_value FROM r WHERE total_cnt > 10000
