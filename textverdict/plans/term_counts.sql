WITH w AS (
  SELECT id, unnest(list_filter(@TOKENS(text)@, lambda x: lower(x) NOT IN @STOP_WORDS@)) AS term FROM corpus WHERE text IS NOT NULL
), per_doc AS (
  SELECT id, term, count(*) AS count FROM w GROUP BY id, term
), vocab AS (
  SELECT term FROM (SELECT term, sum(count) AS total FROM per_doc GROUP BY term) ORDER BY total DESC, term LIMIT 262144
)
SELECT id, term, count FROM per_doc WHERE term IN (SELECT term FROM vocab)
