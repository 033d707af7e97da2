"""Removal of repeated passages against a count of every string."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from stockroom.llm import repeats
from tests.llm.tables import documents

LENGTH = 20


def plain_removal(texts: list[str | None], length: int) -> list[tuple[list[tuple[int, int]], bytes]]:
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    found = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        edges = [i for i in range(len(d) + 1) if (i > 0 and gone[i - 1]) != (i < len(d) and gone[i])]
        found.append((list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(d, gone) if not g)))
    return found


def passages(seed: int) -> list[str | None]:
    """Texts that share passages of all lengths around the limit, in changing surroundings."""
    rng = random.Random(seed)

    def some(n: int) -> str:
        return "".join(rng.choice("abcdé \n") for _ in range(n))

    shared = [some(n) for n in (15, 18, 19, 20, 21, 25, 40, 90)]
    texts: list[str | None] = []
    for _ in range(120):
        texts.append("".join(rng.choice([some(rng.randint(0, 30)), rng.choice(shared)]) for _ in range(rng.randint(0, 8))))
    near = some(300)
    texts += [near[:i] + "#" + near[i + 1 :] for i in (0, 10, 19, 20, 150, 299)]
    return [*texts, None, "", "x" * 19, "y" * 20, "z" * 21, "ab" * 400, texts[3], texts[3], some(60) * 2]


def removed(found) -> dict:
    return {r[0]: ([(s.start, s.end) for s in r.removed], bytes(r.kept)) for r in found.collect()}


def test_removal_equals_a_count_of_every_string(spark, monkeypatch):
    texts = passages(3)
    expected = dict(enumerate(plain_removal(texts, LENGTH)))
    assert removed(repeats.drop_repeats(documents(spark, texts), LENGTH)) == expected
    # Many small sorting tasks, anchors counted by digest, and texts looked at in pieces.
    monkeypatch.setattr(repeats, "STRINGS_PER_TASK", 20)
    monkeypatch.setattr(repeats, "SORTED_PER_ANCHOR", 4)
    assert removed(repeats.drop_repeats(documents(spark, texts), LENGTH)) == expected


def test_long_texts_are_looked_at_in_pieces(monkeypatch):
    monkeypatch.setattr(repeats, "PIECE", 50)
    data = np.frombuffer("".join(t or "" for t in passages(4)).encode(), dtype=np.uint8)
    start, width, lead, _, _ = repeats.find_runs(data, LENGTH)
    assert start.tolist() == [0, *np.cumsum(width)[:-1].tolist()] and width.sum() == len(data) - LENGTH + 1
    assert (lead >= width - 1).all()


def test_texts_with_colliding_hashes_are_told_apart():
    """A sequence made so that it and its mirror have one polynomial hash, whatever the base."""
    bits = np.array([i.bit_count() % 2 for i in range(2048)], dtype=np.uint8)
    pair = [bits + 97, 98 - bits]
    assert len({int(repeats.Hashes(data).of(np.array([0]), 2048)[0]) for data in pair}) == 1
    assert len({int(repeats.find_runs(data, 2048)[4][0]) for data in pair}) == 2


def test_suffixes_sort_by_their_bytes():
    rng = random.Random(1)
    data = np.frombuffer(bytes(rng.choice(b"ab") for _ in range(500)), dtype=np.uint8)
    suffixes = repeats.Suffixes(data, LENGTH)
    at = np.array(rng.sample(range(500 - LENGTH), 300))
    group = np.sort(np.array([rng.randrange(5) for _ in at]))
    keys = [(g, data[a : a + LENGTH].tobytes()) for g, a in zip(group, at)]
    assert [keys[i] for i in suffixes.sort(at, group)] == sorted(keys)


def test_repeated_ids_and_an_empty_table(spark):
    docs = documents(spark, ["a long text that stands here twice", "something else that is unique"])
    twice = docs.union(docs.where("doc_id = 0"))
    found = repeats.drop_repeats(twice, LENGTH)
    assert sorted((r.doc_id, len(r.kept)) for r in found.collect()) == [(0, 0), (0, 0), (1, 29)]
    assert repeats.drop_repeats(docs.limit(0), LENGTH).count() == 0
