"""Document outliers against the same estimate written out in numpy."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np

from stockroom.llm import quality
from tests.llm.tables import by_id

SCHEMA = "doc_id long, text string, lang string, source string"
FLOORS = np.array([0.5, 0.5, 0.5, 0.15]) * 100


def prose(rng: random.Random, symbol: str = " ") -> str:
    letters = rng.choice(["etaoin", "etaoinshrdlu", "xyz"])
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(60, 500))]
    return symbol.join([*words, *words[: rng.choice([0, 0, 20])]])


def some_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    kinds = [("en", "a")] * 160 + [("en", "b")] * 40 + [("fr", "a")] * 60 + [("fr", None)] * 7 + [(None, "b")] * 3
    rows = [(i, prose(rng, "$$ " if i % 25 == 0 else " "), *kind) for i, kind in enumerate(kinds)]
    return [*rows, (len(kinds), None, "en", "a"), (len(kinds) + 1, "short", "de", "a")]


def vector(row) -> list[int]:
    values = (
        math.log(row.n_words),
        row.word_chars / row.n_words,
        math.log(1 + 100 * row.n_symbols / row.word_chars),
        math.sqrt(row.n_repeat_words / row.n_words),
    )
    return [math.floor(100 * v + 0.5) for v in values]


def distances(x: np.ndarray, centre: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    solved = np.linalg.solve(np.linalg.cholesky(covariance + np.diag(FLOORS**2)), (x - centre).T)
    return (solved**2).sum(axis=0)


def rounded(distance: np.ndarray) -> np.ndarray:
    return np.floor(100 * np.log1p(distance) + 0.5)


def estimate(x: np.ndarray):
    low, centre, high = np.percentile(x, [25, 50, 75], axis=0)
    covariance = np.diag(((high - low) / 1.349) ** 2)
    for _ in range(3):
        far = rounded(distances(x, centre, covariance))
        near = x[far <= np.percentile(far, 75)]
        centre, covariance = near.mean(axis=0), np.cov(near.T, bias=True)
    median = math.expm1(np.percentile(rounded(distances(x, centre, covariance)), 50) / 100)
    return centre, covariance + np.outer(centre, centre), median


def plain_distances(found: dict, rows: list[tuple]) -> dict[int, float]:
    judged = {i: vector(found[i]) for i, *_ in rows if not found[i].base_failed}
    pools = defaultdict(list)
    for i, _, lang, source in rows:
        if i in judged:
            for pool in ((), (lang,), (lang, source)):
                pools[pool].append(judged[i])
    estimates = {pool: estimate(np.array(x, dtype=float)) for pool, x in pools.items()}
    result = {}
    for i, _, *group in rows:
        if i in judged:
            blend = estimates[()]
            for pool in ((group[0],), tuple(group)):
                n = len(pools[pool])
                blend = [(n * own + 50 * wide) / (n + 50) for own, wide in zip(estimates[pool], blend)]
            centre, second, median = blend
            (distance,) = distances(np.array([judged[i]], dtype=float), centre, second - np.outer(centre, centre))
            result[i] = distance / max(1.0, median / 3.357)
    return result


def test_distances_equal_numpy(spark):
    rows = some_rows(4)
    found = by_id(quality.judge_quality(spark.createDataFrame(rows, SCHEMA)))
    expected = plain_distances(found, rows)
    assert {i for i, r in found.items() if r.distance is not None} == set(expected)
    for i, distance in expected.items():
        assert math.isclose(found[i].distance, distance, rel_tol=1e-6, abs_tol=1e-6)
        assert found[i].kept == (distance <= quality.CUTOFF)
    assert 0 < sum(not found[i].kept for i in expected) < len(expected) / 5


def test_verdicts_do_not_depend_on_the_order_of_rows(spark):
    docs = spark.createDataFrame(some_rows(6), SCHEMA)
    first, second = (by_id(quality.judge_quality(docs.repartition(n, "text"))) for n in (1, 13))
    assert first == second
