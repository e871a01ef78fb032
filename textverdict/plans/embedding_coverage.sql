WITH rows AS (
  SELECT id, title, text, label,
         CASE WHEN label = 'FAKE' THEN 1.0 ELSE 0.0 END::DOUBLE AS label_index,
         (('0x' || substr(md5('42:' || id::VARCHAR), 1, 8))::BIGINT % 100)::INTEGER AS bucket
  FROM corpus WHERE title IS NOT NULL AND text IS NOT NULL
),
train AS (SELECT * FROM rows WHERE bucket < 70),
words AS (
  SELECT 'text' AS field, unnest(list_filter(@TOKENS(text)@, lambda x: lower(x) NOT IN @STOP_WORDS@)) AS word FROM train
  UNION ALL
  SELECT 'title' AS field, unnest(list_filter(@TOKENS(title)@, lambda x: lower(x) NOT IN @STOP_WORDS@)) AS word FROM train
),
vocab AS (SELECT field, word, count(*) AS count FROM words GROUP BY field, word HAVING count(*) >= 5),
all_words AS (
  SELECT id, 'text' AS field, unnest(list_filter(@TOKENS(text)@, lambda x: lower(x) NOT IN @STOP_WORDS@)) AS word FROM rows
  UNION ALL
  SELECT id, 'title' AS field, unnest(list_filter(@TOKENS(title)@, lambda x: lower(x) NOT IN @STOP_WORDS@)) AS word FROM rows
),
counted AS (
  SELECT w.id,
         count(*) FILTER (WHERE w.field = 'text') AS n_text,
         count(v.word) FILTER (WHERE w.field = 'text') AS known_text,
         count(*) FILTER (WHERE w.field = 'title') AS n_title,
         count(v.word) FILTER (WHERE w.field = 'title') AS known_title
  FROM all_words w LEFT JOIN vocab v ON w.field = v.field AND w.word = v.word
  GROUP BY w.id
)
SELECT r.id, coalesce(n_text, 0) AS n_text, coalesce(known_text, 0) AS known_text,
       coalesce(n_title, 0) AS n_title, coalesce(known_title, 0) AS known_title
FROM rows r LEFT JOIN counted c ON r.id = c.id
