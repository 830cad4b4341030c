SELECT seq, id,
       first_value(ts_ms) OVER (PARTITION BY id ORDER BY seq) AS ts_ms,
       CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
FROM readings
WHERE vc IS NOT NULL
