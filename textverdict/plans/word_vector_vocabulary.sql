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
vocab AS (SELECT field, word, count(*) AS count FROM words GROUP BY field, word HAVING count(*) >= 5)
SELECT field, word, count FROM vocab
