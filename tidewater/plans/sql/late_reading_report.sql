WITH m AS (
  SELECT id, ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS watermark_ms
  FROM readings
)
SELECT id, count(*) AS readings,
       count(*) FILTER (WHERE ts_ms < watermark_ms) AS late,
       max(watermark_ms - ts_ms) FILTER (WHERE ts_ms < watermark_ms) AS max_late_ms
FROM m GROUP BY id
