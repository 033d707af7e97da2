"""Ranked search against scores of all pairs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from stockroom.llm import ranking
from tests.llm.tables import documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def plain_ranking(texts: dict[int, str | None], queries: list[tuple[int, str | None]], k: int) -> list[tuple]:
    found = {i: Counter(terms(t)) for i, t in texts.items()}
    n_docs, n_total = sum(1 for c in found.values() if c), sum(c.total() for c in found.values())
    holding = Counter(t for c in found.values() for t in c)
    rows = []
    for item, text in queries:
        scores = []
        for i, counts in found.items():
            score = 0
            for term in terms(text):
                if counts[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                    norm = 75 + 25 * counts.total() * n_docs // n_total
                    score += weight * (10**9 * counts[term] // (1000 * counts[term] + 12 * norm))
            scores.append((-score, i))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(rows)


def some_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    words = ["the", "The", "of", "été", "ÉTÉ", *(f"w{i}" for i in range(200))]

    def text() -> str:
        return " ".join(rng.choice(words[: rng.choice([5, 40, 205])]) for _ in range(rng.randint(0, 60)))

    texts = [text() for _ in range(1500)]
    return [*texts, texts[0], texts[0], None, "", "--", "the " * 20_000]


def test_ranking_equals_all_pairs(spark, monkeypatch):
    texts = some_texts(1)
    queries = list(enumerate(["the", "of The the", *(t for t in texts[40:130]), None, "", "unknown words", "été w1 w2 w3"]))
    asked = spark.createDataFrame(queries, "item_id long, text string")
    expected = plain_ranking(dict(enumerate(texts)), queries, 20)
    assert sorted(map(tuple, ranking.rank_documents(documents(spark, texts), asked).collect())) == expected
    monkeypatch.setattr(ranking, "QUERIES_AT_ONCE", 30)
    assert sorted(map(tuple, ranking.rank_documents(documents(spark, texts), asked).collect())) == expected


def test_pruning_leaves_pairs_out(monkeypatch):
    import numpy as np

    rng = np.random.default_rng(2)
    queries = np.zeros((64, 64))
    queries[np.arange(64), np.arange(64)] = rng.integers(1, 100, 64)
    search, seen = ranking.Search(queries, 3), []
    offer = search._offer
    monkeypatch.setattr(search, "_offer", lambda *args: (seen.append(args), offer(*args)))
    for start in range(0, 5120, 512):
        docs = np.zeros((512, 64))
        docs[np.arange(512), rng.integers(0, 64, 512)] = rng.integers(1, 1000, 512)
        search.add(docs, list(range(start, start + 512)))
    assert len(list(search.found())) == 192
    assert len(seen) < 5120 / 2
