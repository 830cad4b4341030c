WITH r AS (SELECT cnt, value, row_number() OVER (ORDER BY seq) - 1 AS rk FROM measurements),
n AS (SELECT count(*) AS rows FROM measurements),
s AS (SELECT * FROM (VALUES (1), (2), (5), (10), (20), (50), (100), (1000), (10000)) v(window_size))
SELECT CAST(s.window_size AS BIGINT) AS window_size, CAST(n.rows // s.window_size AS BIGINT) AS windows,
       CAST(coalesce(sum(r.cnt), 0) AS BIGINT) AS total_cnt, coalesce(sum(r.value), 0.0) AS total_value
FROM s CROSS JOIN n LEFT JOIN r ON r.rk < (n.rows // s.window_size) * s.window_size
GROUP BY s.window_size, n.rows
