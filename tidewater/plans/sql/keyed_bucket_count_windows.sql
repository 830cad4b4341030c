WITH b AS (SELECT *, CAST(trunc(24 * value) AS INTEGER) AS bucket FROM measurements),
r AS (SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY seq) - 1 AS rk FROM b)
SELECT bucket, rk // 10 AS window_no, CAST(sum(cnt) AS BIGINT) AS cnt, sum(value) AS value
FROM r GROUP BY bucket, rk // 10 HAVING count(*) = 10
