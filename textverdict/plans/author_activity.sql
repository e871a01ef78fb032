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
k AS (SELECT *, lower(nfc_normalize(autore)) AS author_key FROM v)
SELECT author_key, count(*) AS n_requests, count(*) FILTER (WHERE accepted) AS n_accepted,
       min(received_at) AS first_at, max(received_at) AS last_at
FROM k WHERE author_key IS NOT NULL AND author_key <> ''
GROUP BY author_key
