WITH cursor AS (
  SELECT coalesce((
    SELECT mark FROM (
      SELECT mark, row_number() OVER (ORDER BY updated_at DESC, mark DESC NULLS LAST) AS rn
      FROM extract_marks WHERE source = 'articoli'
    ) WHERE rn = 1), 0) AS mark
)
SELECT id, autore, titolo, testo FROM articles WHERE id > (SELECT mark FROM cursor)
