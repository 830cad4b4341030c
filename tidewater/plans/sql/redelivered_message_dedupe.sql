SELECT "partition", "offset", key, value
FROM (
  SELECT *, row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset") AS rn
  FROM messages WHERE topic = 'water-partials'
)
WHERE rn = 1
