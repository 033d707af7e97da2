"""Quality statistics by a plain count, and what both judgements decide."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from stockroom.llm import toxicity
from stockroom.llm.quality import judge_quality
from tests.llm.tables import by_id, documents, odd_texts


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality(spark):
    texts = odd_texts(["a", "b", "é😀", " ", " ", "\n", "\t", "#", "$", "\u00a0", "\x0b"], 1500, longest=60)
    rng = random.Random(8)

    def prose() -> str:
        return " ".join("".join(rng.choice("etaoin") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(80, 400)))

    good = [prose() for _ in range(200)]
    noise = [re.sub(" ", "$$$ ", prose()) for _ in range(10)]
    texts += good + noise
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en"))
    found = by_id(judge_quality(docs))
    for i, text in enumerate(texts):
        row = found[i]
        n = plain_counts(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == n
        assert row.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])
        assert not (row.base_failed and row.kept)
    first = len(texts) - len(good) - len(noise)
    assert sum(found[i].kept for i in range(first, first + len(good))) >= len(good) - 1
    assert not any(found[i].kept for i in range(first + len(good), len(texts)))
    assert judge_quality(docs.limit(0)).count() == 0


def test_quality_of_small_groups(spark):
    """Too few documents of a source, or of a language, are judged by wider groups."""
    rng = random.Random(9)

    def prose() -> str:
        return " ".join("".join(rng.choice("etaoin") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(80, 400)))

    kinds = [("en", "large")] * 150 + [("en", "small")] * 10 + [("fr", "small")] * 10 + [(None, None)] * 10
    texts = [re.sub(" ", "$$$ ", prose()) if i >= 150 and i % 10 == 0 else prose() for i in range(len(kinds))]
    rows = [(i, text, *kind) for i, (text, kind) in enumerate(zip(texts, kinds, strict=True))]
    found = by_id(judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert all(row.distance is not None for row in found.values())
    assert [i for i in range(150, len(kinds)) if not found[i].kept] == [150, 160, 170]
    alone = by_id(judge_quality(documents(spark, [texts[0]])))
    assert alone[0].distance == 0 and alone[0].kept


def test_toxicity_of_unseen_spellings(spark):
    # Made-up text; "grubnik" stands for an insult, in spellings that training never sees.
    rng = random.Random(3)

    def text(*extra: str) -> str:
        words = ["".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 8))) for _ in range(25)]
        return " ".join(rng.sample([*words, *extra], len(words) + len(extra)))

    texts = [text("grubnik", f"grubnik{rng.choice('abcde')}") if i % 3 == 0 else text() for i in range(1500)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(1500)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert model == toxicity.fit(docs.repartition(3), labels)
    new = [text("grubniks!", "grubnikx") for _ in range(130)] + [text() for _ in range(270)] + [None, "", "x" * 50_000]
    held = documents(spark, new)
    scores = {i: r.score for i, r in by_id(toxicity.score_toxicity(held, model)).items()}
    right = sum((scores[i] >= 0.5) == (i < 130) for i in range(400))
    assert right >= 360 and all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(new)
    kept = toxicity.drop_toxic(held, model)
    assert kept.columns == held.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s < 0.5}
    one_class = toxicity.fit(docs, labels.where("toxic = 0"))
    assert max(r.score for r in toxicity.score_toxicity(held, one_class).collect()) < 0.01
