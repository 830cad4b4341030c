SELECT CAST(sum(cnt) AS BIGINT) AS total_cnt, sum(value) AS total_value FROM measurements
