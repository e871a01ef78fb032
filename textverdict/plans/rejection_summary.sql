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
f AS (
  SELECT request_id, received_at, 'titolo' AS field FROM v WHERE bad_titolo
  UNION ALL SELECT request_id, received_at, 'testo' FROM v WHERE bad_testo
  UNION ALL SELECT request_id, received_at, 'autore' FROM v WHERE bad_autore
)
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, field, count(DISTINCT request_id) AS n_rejected
FROM f GROUP BY 1, 2
