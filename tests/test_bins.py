"""The state of a putaway run against plain dictionaries, with common and rare products."""

from __future__ import annotations

import random

import pytest

from stockroom.operators import putaway


@pytest.mark.parametrize("many", [0, 3, 500])
def test_bins_choose_like_a_full_search(monkeypatch, many):
    monkeypatch.setattr(putaway, "MANY_HOLDERS", many)
    rng = random.Random(many)
    bins = putaway.Bins()
    free, flag, held = {}, {}, set()
    for loc in range(40):
        free[loc], flag[loc] = rng.randint(0, 60), rng.choice("YN")
        bins.add_location(loc, flag[loc], free[loc])
    for _ in range(60):
        loc, product = rng.randrange(45), rng.randrange(6)
        bins.hold(loc, product)
        if loc in free:
            held.add((loc, product))
    for _ in range(3000):
        want, product, qty, prefer = rng.choice("YN"), rng.randrange(6), rng.randint(1, 12), rng.random() < 0.8
        fits = [(prefer and (loc, product) not in held, free[loc], loc) for loc in free if flag[loc] == want and free[loc] >= qty]
        found = bins.choose(want, product, qty, prefer)
        expected = min(fits)[2] if fits else None
        assert found == (None if expected is None else (expected, int((expected, product) not in held)))
        if expected is None:
            loc = rng.choice([i for i in free if flag[i] == want])
            bins.release(loc, 30)
            free[loc] += 30
        else:
            was_held = bins.place(expected, product, qty)
            assert was_held == ((expected, product) in held)
            if rng.random() < 0.3:
                bins.unplace(expected, product, qty, was_held)
            else:
                free[expected] -= qty
                held.add((expected, product))


def test_ranking_stays_in_short_blocks(monkeypatch):
    monkeypatch.setattr(putaway.Ranking, "BLOCK", 4)
    rng = random.Random(1)
    entries = {(rng.randrange(50), i) for i in range(60)}
    ranking = putaway.Ranking(entries)
    for i in range(60, 2000):
        if entries and rng.random() < 0.5:
            gone = rng.choice(sorted(entries))
            entries.remove(gone)
            ranking.remove(gone)
        else:
            entry = rng.randrange(50), i
            entries.add(entry)
            ranking.add(entry)
        assert [e for block in ranking.blocks for e in block] == sorted(entries)
        assert all(0 < len(block) <= 8 for block in ranking.blocks)
        qty = rng.randrange(55)
        assert ranking.tightest(qty) == min((e for e in entries if e[0] >= qty), default=(None, None))[1]
