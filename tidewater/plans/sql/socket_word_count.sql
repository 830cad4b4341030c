WITH t AS (
  SELECT line_id,
         CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines
), e AS (
  SELECT line_id, toks, unnest(generate_series(1, len(toks))) AS i FROM t
)
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS word,
       CAST(row_number() OVER (PARTITION BY toks[i] ORDER BY line_id, i) AS BIGINT) AS cnt
FROM e
