SELECT seq, shard, CAST(row_number() OVER (PARTITION BY shard ORDER BY seq) - 1 AS BIGINT) AS ordinal FROM readings
