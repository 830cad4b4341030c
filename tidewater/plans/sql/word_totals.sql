WITH t AS (
  SELECT CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines
)
SELECT word, count(*) AS cnt FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
