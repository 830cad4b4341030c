WITH a AS (
  SELECT id, vc, ingest_ts, coalesce(lag(vc) OVER (PARTITION BY id ORDER BY seq), 0) AS prev_vc
  FROM readings WHERE vc IS NOT NULL
)
SELECT strftime(make_timestamp(epoch_us(ingest_ts)), '%Y-%m-%d %H') AS bucket,
       'Sensor=' || id || ' current level=' || vc || ', previous level=' || prev_vc || ', differs by more than 10' AS line
FROM a WHERE abs(CAST(vc AS BIGINT) - prev_vc) > 10
