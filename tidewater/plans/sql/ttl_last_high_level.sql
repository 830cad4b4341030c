WITH r AS (
  SELECT seq, id, vc, epoch_us(ingest_ts) AS clk FROM readings WHERE vc IS NOT NULL
), g AS (
  SELECT *, CASE WHEN clk - lag(clk) OVER (PARTITION BY id ORDER BY seq) >= 5000000 THEN 1 ELSE 0 END AS expired FROM r
), s AS (
  SELECT *, sum(expired) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment FROM g
)
SELECT seq, id, vc,
       last_value(CASE WHEN vc > 5 THEN vc END IGNORE NULLS)
         OVER (PARTITION BY id, segment ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_high
FROM s
