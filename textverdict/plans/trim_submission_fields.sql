SELECT request_id, received_at, id,
       regexp_replace(titolo, @TRIM@, '', 'g') AS titolo,
       regexp_replace(testo, @TRIM@, '', 'g') AS testo,
       regexp_replace(autore, @TRIM@, '', 'g') AS autore
FROM submissions
