SELECT id, strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H') AS bucket,
       count(*) AS readings,
       count(*) FILTER (WHERE vc = 65535) AS stuck,
       count(*) FILTER (WHERE vc <> 65535) AS other,
       count(*) FILTER (WHERE vc <> 65535) = 0 AS stuck_only
FROM readings
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE vc = 65535) > 0
