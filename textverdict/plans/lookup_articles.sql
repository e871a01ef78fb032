SELECT l.requested_at, l.article_id, a.id IS NOT NULL AS found, a.autore, a.titolo, a.testo
FROM lookups l LEFT JOIN articles a ON l.article_id = a.id
