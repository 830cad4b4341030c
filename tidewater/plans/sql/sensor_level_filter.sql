SELECT seq, id, ts_ms, vc FROM readings WHERE id = 'wl-core-0001' AND vc = 8
