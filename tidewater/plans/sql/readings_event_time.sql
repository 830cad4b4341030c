WITH m AS (
  SELECT seq, ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS watermark_ms
  FROM readings
)
SELECT seq, make_timestamp(ts_ms * 1000) AS event_time, watermark_ms, coalesce(ts_ms < watermark_ms, false) AS behind FROM m
