SELECT seq, CAST(0 AS INTEGER) AS pos, coalesce(CAST(vc AS VARCHAR), 'null') AS text FROM readings WHERE id = 'wl-core-0001'
UNION ALL
SELECT seq, CAST(0 AS INTEGER), CAST(ts_ms AS VARCHAR) FROM readings WHERE id = 'wl-nrth-00000'
UNION ALL
SELECT seq, CAST(1 AS INTEGER), coalesce(CAST(vc AS VARCHAR), 'null') FROM readings WHERE id = 'wl-nrth-00000'
