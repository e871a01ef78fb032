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
)
SELECT request_id,
       map_from_entries(list_filter([
         CASE WHEN bad_titolo THEN {'k': 'titolo', 'v': 'Inserire titolo'} END,
         CASE WHEN bad_testo THEN {'k': 'testo', 'v': 'Inserire testo'} END,
         CASE WHEN bad_autore THEN {'k': 'autore', 'v': 'Inserire autore'} END
       ], lambda x: x IS NOT NULL)) AS errors,
       (bad_titolo::INTEGER + bad_testo::INTEGER + bad_autore::INTEGER)::INTEGER AS n_errors
FROM v WHERE NOT accepted
