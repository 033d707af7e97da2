"""Near duplicates and benchmark items against plain comparisons of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pandas as pd
import xxhash

from stockroom.llm import simhash
from stockroom.llm.components import connected_components
from stockroom.llm.decontamination import drop_contaminated, find_benchmark_items, tiles
from tests.llm.tables import by_id, documents


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    values = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def plain_classes(links: list[tuple], nodes: list) -> dict:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def close_texts(rng: random.Random) -> list[str | None]:
    """Groups of texts that differ in a few words, copies, and odd rows."""
    texts: list[str | None] = []
    for _ in range(25):
        words = [rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(300)]
        for _ in range(rng.randint(1, 8)):
            own = list(words)
            own[rng.randrange(300)] = "changed"
            texts += [" ".join(own)] * rng.randint(1, 2)
    return [*texts, None, "", " \n", "one", "One", "two words"]


def test_groups_equal_all_pairs(spark, monkeypatch):
    texts = close_texts(random.Random(2))
    prints = [plain_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = plain_classes(links, list(range(len(texts))))
    assert len(set(expected.values())) < len(set(prints)), "the texts should hold close but different fingerprints"
    for branch_size in (simhash.BRANCH_SIZE, 5):  # one task, and many branches
        monkeypatch.setattr(simhash, "BRANCH_SIZE", branch_size)
        found = by_id(simhash.near_duplicates(documents(spark, texts)))
        assert {i: r.fingerprint % 2**64 for i, r in found.items()} == dict(enumerate(prints))
        assert {i: r.component_id for i, r in found.items()} == expected
    docs = documents(spark, texts)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_cluster_of_many_different_fingerprints(spark):
    """All numbers up to three flipped bits from one centre form one group."""
    centre = 0x0123456789ABCDEF
    near = [centre ^ sum(1 << b for b in flips) for n in range(4) for flips in combinations(range(64), n)]
    far = centre ^ 0xFFFF
    values = [v - 2**64 if v >= 2**63 else v for v in [*near, far]]
    table = spark.createDataFrame(pd.DataFrame({"fingerprint": values}))
    found = connected_components(simhash.near_links(table)).toPandas()
    assert len(found) == len(near) and far not in set(found.node)
    assert set(found.root) == {min(values)}


def test_components_of_long_paths(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)]
    links += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    nodes = sorted({n for link in links if link[0] != link[1] for n in link})
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "x long, y long"))
    assert dict(found.collect()) == plain_classes([x for x in links if x[0] != x[1]], nodes)


def test_benchmark_items(spark):
    item = "which of these seven rivers flows north through the old desert towns before it meets the quiet sea"
    halves = item.split()[9:] + ["and", "then"] + item.split()[:9]
    texts = [
        f"intro words {item.upper()}! more",
        "so " + " ".join(halves),  # reordered
        "unrelated " * 400,
        " ".join(item.split()[:9]),  # half of it
        None,
        "",
        f"{item}\n" * 200,
    ]
    docs = documents(spark, texts)
    items = spark.createDataFrame(
        [(1, item), (1, item), (2, None), (3, ""), (4, "too short"), (5, "never seen " * 9)], "item_id long, text string"
    )
    found = {(r.doc_id, r.item_id): r for r in find_benchmark_items(docs, items).collect()}
    assert set(found) == {(0, 1), (1, 1), (6, 1)}
    assert found[0, 1].coverage == 1.0 and [tuple(t) for t in found[0, 1].tiles] == [(2, 0, 18)]
    assert [tuple(t) for t in found[1, 1].tiles] == [(1, 9, 9), (12, 0, 9)]
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert find_benchmark_items(docs, items.limit(0)).count() == 0
    assert find_benchmark_items(docs.limit(0), items).count() == 0


def test_short_and_unspaced_benchmark_items(spark):
    items = ["quiet harbour lights", "Sextant", "这条河流经过哪个城市？", "潮汐表"]
    texts = ["the quiet Harbour: lights out", "harbour quiet lights", "a sextant", "上一题：「这条河流经过哪个城市」是地理题。", "看潮汐表吧", "潮汐", None]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_benchmark_items(documents(spark, texts), table).collect()
    assert {(r.doc_id, r.item_id, r.coverage) for r in found} == {(0, 0, 1.0), (2, 1, 1.0), (3, 2, 1.0), (4, 3, 1.0)}


def test_tiling_of_repetitive_texts():
    """One word filling both texts takes time in proportion to their lengths."""
    assert tiles([7] * 100_000, range(100_000), [7] * 1_000, 5) == [(0, 0, 1_000)]
    assert tiles([1, 2] * 30_000, range(60_000), [2, 1] * 400, 5) == [(1, 0, 800)]
    assert tiles([], [], [1, 2], 1) == tiles([1], [0], [], 1) == []
