SELECT seq, id, ts_ms, vc, shard, ingest_ts
FROM (SELECT *, row_number() OVER (PARTITION BY id, ts_ms, vc ORDER BY seq) AS copy_no FROM readings)
WHERE copy_no = 1
