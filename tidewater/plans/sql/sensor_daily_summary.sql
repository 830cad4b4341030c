WITH m AS (
  SELECT id, CAST(epoch_ms(ts_ms) AS DATE) AS day, vc,
         row_number() OVER (PARTITION BY id, ts_ms, vc ORDER BY seq) > 1 AS resent,
         ts_ms < max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS late
  FROM readings
)
SELECT id, day, count(*) AS readings,
       count(*) FILTER (WHERE resent) AS resent,
       count(*) FILTER (WHERE vc = 65535) AS stuck,
       count(*) FILTER (WHERE late) AS late,
       min(vc) FILTER (WHERE vc <> 65535) AS min_vc,
       max(vc) FILTER (WHERE vc <> 65535) AS max_vc
FROM m GROUP BY id, day
