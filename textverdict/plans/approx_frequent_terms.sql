WITH w AS (
  SELECT unnest(list_filter(@TOKENS(text)@, lambda x: lower(x) NOT IN @STOP_WORDS@)) AS term
  FROM corpus WHERE text IS NOT NULL
), c AS (
  SELECT term, count(*) AS est_count FROM w GROUP BY term
)
SELECT term, est_count FROM c WHERE est_count >= 0.001 * (SELECT sum(est_count) FROM c)
