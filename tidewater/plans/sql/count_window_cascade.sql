WITH r AS (SELECT *, row_number() OVER (ORDER BY seq) - 1 AS rk FROM measurements)
SELECT rk // 4 AS window_no, CAST(sum(cnt) AS BIGINT) AS cnt, sum(value) AS value
FROM r GROUP BY rk // 4 HAVING count(*) = 4
