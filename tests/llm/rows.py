"""Small made-up documents for the tests, with nulls, repeated rows and odd texts."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, list long"


def documents(spark, extra=(), seed=3):
    """Invented prose; the column ``list`` clashes with a name that operators use inside."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 12, 60, 150, 300]))) for _ in range(60)]
    passage = " ".join(rng.choices(vocabulary, k=90))
    for i in range(0, 12, 2):
        texts[i] = f"{texts[i]} {passage} {texts[i + 1]}"
    for i in range(20, 30):  # near copies
        words = texts[20].split() if i > 20 else rng.choices(vocabulary, k=200)
        words[rng.randrange(len(words))] = "changed"
        texts[i] = " ".join(words)
    odd = [None, "", " \n\t", "word", "two words", "Ünï¢ödé 　 text", "x" * 3000, "ab " * 1500,
           "line\nline\n\nline\n", texts[0], texts[0], texts[3].upper()]
    rows = [(i, text, "en", None if i % 7 == 0 else f"s{i % 3}", 0, 1) for i, text in enumerate([*texts, *odd, *extra])]
    rows += [rows[5], rows[5], (None, texts[7], None, "s1", None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def ordered(rows):
    """Rows as tuples in an order that allows nulls."""
    return sorted(map(tuple, rows), key=lambda row: [(x is None, x) for x in row])
