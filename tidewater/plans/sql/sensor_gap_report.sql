WITH g AS (
  SELECT id, seq, epoch_us(ingest_ts) - lag(epoch_us(ingest_ts)) OVER (PARTITION BY id ORDER BY seq) AS gap_us
  FROM readings
)
SELECT id, seq, gap_us // 1000 AS gap_ms FROM g WHERE gap_us >= 5000000
