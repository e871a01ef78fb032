WITH w AS (SELECT id, list_filter(@TOKENS(text)@, lambda x: lower(x) NOT IN @STOP_WORDS@) AS words FROM corpus WHERE text IS NOT NULL)
SELECT id, CASE WHEN len(words) >= 3
                THEN list_transform(range(1, len(words) - 1), lambda i: words[i] || ' ' || words[i + 1] || ' ' || words[i + 2])
                ELSE []::VARCHAR[] END AS trigrams
FROM w
