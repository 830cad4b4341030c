WITH r AS (SELECT *, row_number() OVER (ORDER BY seq) - 1 AS rk FROM measurements)
SELECT rk // 10 AS window_no, CAST(sum(cnt) AS BIGINT) AS cnt, min(ts_ms) AS ts_ms, sum(value) AS value
FROM r GROUP BY rk // 10 HAVING count(*) = 10
