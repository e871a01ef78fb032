SELECT id, autore, titolo, testo FROM articles WHERE id = 1
