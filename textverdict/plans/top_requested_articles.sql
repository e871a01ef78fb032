WITH c AS (
  SELECT article_id, count(*) AS n_requests FROM lookups WHERE article_id IS NOT NULL GROUP BY article_id
), r AS (
  SELECT row_number() OVER (ORDER BY n_requests DESC, article_id ASC)::INTEGER AS rank, article_id, n_requests FROM c
)
SELECT rank, article_id, n_requests, article_id IN (SELECT id FROM articles WHERE id IS NOT NULL) AS found
FROM r WHERE rank <= 10
