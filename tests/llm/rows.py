"""Small invented documents for the tests: copies, ties, odd texts and columns with clashing names."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def documents(spark, texts: dict[int | None, str | None] | list[tuple], source=lambda i: f"s{(i or 0) % 3}"):
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return spark.createDataFrame(
        [(i, t, "en", source(i), None if t is None else len(t)) for i, t in rows], SCHEMA
    )


#: Texts that have broken text code before; the ids are those of the test that uses them.
ODD_TEXTS = [
    None, "", " ", "\n", "\n\n\n", "a", "A\tb\x0bC", "é" * 50, "  x", "\U0001f600 " * 30, "x" * 5000,
    "la " * 300, "\x00 \x1f", "end\n",
]


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}
