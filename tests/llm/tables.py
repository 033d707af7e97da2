"""Small tables for the text operators. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, root long, n_words int"


def documents(spark, texts, start: int = 0):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(start + i, t, "en", "src", len(t or ""), "x", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def odd_texts(alphabet: list[str], count: int, seed: int = 5, longest: int = 14) -> list[str | None]:
    """Random texts of the given parts, with empty, null, repeated and very long ones."""
    rng = random.Random(seed)
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, longest))) for _ in range(count)]
    return [*texts, texts[0], "", None, " ", "\n", "x" * 50_000, "ab " * 20_000]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(df) -> dict:
    return {row[0]: row for row in df.collect()}
