SELECT cnt AS key_cnt, CAST(sum(cnt) AS BIGINT) AS total_cnt, min(ts_ms) AS earliest_ts_ms, sum(value) AS total_value
FROM measurements GROUP BY cnt
