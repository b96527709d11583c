"""Small document tables (all texts are made up for the tests)."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    """Documents from (doc_id, text) pairs."""
    return spark.createDataFrame([(i, t, None, "a", 1) for i, t in texts], SCHEMA)


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(words))


def odd_texts():
    """Nulls, empty and blank texts, copies, near copies, a repeated row, a long text, other scripts."""
    a, b = prose(1, 120), prose(2, 80)
    near = a.split()
    near[60] = "changed"
    return [(1, a), (2, a.upper()), (3, " ".join(near)), (4, b), (5, None), (6, ""), (7, " \n\t"), (8, b), (8, b),
            (None, a), (9, "Ünïcode " + b + " ÄÖÜ"), (10, "short"), (11, "SHORT"), (12, prose(3, 9000)), (13, "ab cd ef"),
            (14, prose(4, 40) + " " + a), (15, "日本語 😀 text")]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
