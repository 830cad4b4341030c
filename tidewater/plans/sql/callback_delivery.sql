SELECT seq, id, ts_ms, vc FROM readings
