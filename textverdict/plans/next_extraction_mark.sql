WITH cursor AS (
  SELECT coalesce((
    SELECT mark FROM (
      SELECT mark, row_number() OVER (ORDER BY updated_at DESC, mark DESC NULLS LAST) AS rn
      FROM extract_marks WHERE source = 'articoli'
    ) WHERE rn = 1), 0) AS mark
)
SELECT (SELECT mark FROM cursor) AS previous, count(a.id) AS n_published,
       coalesce(max(a.id), (SELECT mark FROM cursor)) AS next
FROM articles a WHERE a.id > (SELECT mark FROM cursor)
