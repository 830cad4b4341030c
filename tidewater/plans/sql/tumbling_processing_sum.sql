SELECT (ts_ms // 5000) * 5000 AS window_start_ms, (ts_ms // 5000) * 5000 + 5000 AS window_end_ms,
       CAST(sum(cnt) AS BIGINT) AS cnt, sum(value) AS value
FROM measurements GROUP BY ts_ms // 5000
