SELECT id, @TOKENS(text)@ AS text_tokens, @TOKENS(title)@ AS title_tokens FROM corpus
