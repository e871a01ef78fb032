WITH c AS (
  SELECT autore, count(*) AS n_articles FROM articles WHERE autore IS NOT NULL GROUP BY autore
), r AS (
  SELECT row_number() OVER (ORDER BY n_articles DESC, autore COLLATE "binary" ASC)::INTEGER AS rank, autore, n_articles FROM c
)
SELECT rank, autore, n_articles FROM r WHERE rank <= 10
