SELECT id, list_filter(@TOKENS(text)@, lambda x: lower(x) NOT IN @STOP_WORDS@) AS text_words, list_filter(@TOKENS(title)@, lambda x: lower(x) NOT IN @STOP_WORDS@) AS title_words FROM corpus
