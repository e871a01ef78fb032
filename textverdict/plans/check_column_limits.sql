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
SELECT request_id, 'autore' AS field, length(autore)::BIGINT AS size, 255::BIGINT AS size_limit
FROM v WHERE accepted AND length(autore) > 255
UNION ALL
SELECT request_id, 'titolo', strlen(titolo)::BIGINT, 65535::BIGINT FROM v WHERE accepted AND strlen(titolo) > 65535
UNION ALL
SELECT request_id, 'testo', strlen(testo)::BIGINT, 65535::BIGINT FROM v WHERE accepted AND strlen(testo) > 65535
