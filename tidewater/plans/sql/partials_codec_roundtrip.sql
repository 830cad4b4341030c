SELECT seq, cnt, ts_ms, value, ts_ms AS key_ts_ms FROM measurements
