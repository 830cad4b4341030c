WITH m AS (
  SELECT id, shard, ingest_ts, ts_ms,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS watermark_ms
  FROM readings
)
SELECT shard, strftime(make_timestamp(epoch_us(ingest_ts)), '%Y-%m-%d %H') AS bucket,
       count(*) AS readings, count(DISTINCT id) AS sensors,
       count(*) FILTER (WHERE ts_ms < watermark_ms) AS late
FROM m GROUP BY 1, 2
