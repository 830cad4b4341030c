WITH r AS (
  SELECT min(seq) AS seq, id, ts_ms, vc FROM readings WHERE vc IS NOT NULL AND vc <> 65535 GROUP BY id, ts_ms, vc
), b AS (
  SELECT *, count(*) OVER past AS n, sum(vc::HUGEINT) OVER past AS s, sum(vc::HUGEINT * vc) OVER past AS q
  FROM r WINDOW past AS (PARTITION BY id ORDER BY ts_ms RANGE BETWEEN 3600000 PRECEDING AND 1 PRECEDING)
)
SELECT seq, id, ts_ms, vc, n, s / n AS mean FROM b
WHERE n >= 10 AND (n * vc - s) * (n * vc - s) > 9 * (n * q - s * s)
