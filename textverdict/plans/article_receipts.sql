WITH d AS (SELECT DISTINCT * FROM submissions),
t AS (
  SELECT request_id, received_at, id,
         regexp_replace(titolo, @TRIM@, '', 'g') AS titolo,
         regexp_replace(testo, @TRIM@, '', 'g') AS testo,
         regexp_replace(autore, @TRIM@, '', 'g') AS autore
  FROM d
),
v AS (
  SELECT *,
         coalesce(length(titolo), 0) = 0 AS bad_titolo,
         coalesce(length(testo), 0) = 0 AS bad_testo,
         coalesce(length(autore), 0) = 0 AS bad_autore,
         coalesce(length(titolo), 0) > 0 AND coalesce(length(testo), 0) > 0 AND coalesce(length(autore), 0) > 0 AS accepted
  FROM t
),
known AS (SELECT id FROM articles WHERE id IS NOT NULL AND id <> 0),
edits AS (SELECT v.* FROM v JOIN known USING (id) WHERE v.accepted),
new_subs AS (SELECT v.* FROM v WHERE v.accepted AND (v.id IS NULL OR v.id = 0 OR v.id NOT IN (SELECT id FROM known))),
numbered AS (
  SELECT new_subs.*, (SELECT coalesce(max(id), 0) FROM articles) + row_number() OVER (ORDER BY received_at, request_id) AS new_id
  FROM new_subs
),
latest AS (
  SELECT * FROM (
    SELECT edits.*, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, request_id DESC) AS rn FROM edits
  ) WHERE rn = 1
),
upserted AS (
  SELECT a.id,
         CASE WHEN l.id IS NULL THEN a.autore ELSE l.autore END AS autore,
         CASE WHEN l.id IS NULL THEN a.titolo ELSE l.titolo END AS titolo,
         CASE WHEN l.id IS NULL THEN a.testo ELSE l.testo END AS testo
  FROM articles a LEFT JOIN latest l ON a.id = l.id
),
accepted_ids AS (
  SELECT request_id, id FROM edits
  UNION ALL
  SELECT request_id, new_id AS id FROM numbered
)
SELECT request_id, id, 'http://localhost:8080/articoli/' || id::VARCHAR AS location FROM accepted_ids
