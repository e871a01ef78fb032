SELECT id,
       json_object('id', id, 'titolo', titolo, 'autore', autore, 'testo', testo,
                   '@timestamp', '2024-04-01T00:00:00.000Z')::VARCHAR AS value
FROM articles
