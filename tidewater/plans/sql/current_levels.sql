SELECT id, max(ts_ms) AS ts_ms, arg_max(vc, (ts_ms, seq)) AS vc, arg_max(seq, (ts_ms, seq)) AS seq
FROM readings WHERE vc IS NOT NULL GROUP BY id
