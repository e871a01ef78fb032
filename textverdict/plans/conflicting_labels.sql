WITH rows AS (
  SELECT id, title, text, label, CASE WHEN label = 'FAKE' THEN 1.0 ELSE 0.0 END::DOUBLE AS label_index
  FROM corpus WHERE title IS NOT NULL AND text IS NOT NULL
), g AS (
  SELECT title, text, count(*) AS n_copies, count(*) FILTER (WHERE label_index = 1.0) AS n_fake
  FROM rows GROUP BY title, text
)
SELECT r.id, r.label, r.label_index, g.n_copies, g.n_fake
FROM rows r JOIN g ON r.title = g.title AND r.text = g.text
WHERE g.n_fake > 0 AND g.n_fake < g.n_copies
