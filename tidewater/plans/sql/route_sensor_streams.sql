SELECT CASE WHEN id = 'wl-core-0001' THEN 'core' WHEN id = 'wl-nrth-00000' THEN 'nrth0' ELSE 'main' END AS route,
       seq, id, ts_ms, vc
FROM readings
