SELECT id, strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H') AS bucket,
       count(*) AS readings, min(vc) AS min_vc, max(vc) AS max_vc, avg(vc) AS mean_vc
FROM readings
WHERE vc IS NOT NULL AND vc <> 65535
GROUP BY 1, 2
