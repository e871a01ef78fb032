SELECT DISTINCT request_id, received_at, id, titolo, testo, autore FROM submissions
