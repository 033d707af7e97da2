"""Removing passages that stand more than once, within a document or across documents.

A byte goes when some string of ``length`` bytes that covers it also starts at
another place. Two equal strings choose the same anchor: the short substring
inside them with the smallest hash. Neighbouring strings mostly share their
anchor and form a run, so a text of n bytes gives far fewer runs than bytes.
Only runs whose anchor stands elsewhere as well can hold a repeat:

* runs that are equal as a whole, by a cryptographic digest of their bytes, are
  repeated throughout;
* the rest, at the edges of repeated passages, is settled by a suffix sort of
  the texts around each anchor. Suffixes are compared through prefix polynomial
  hashes: a binary search finds how far two of them agree, and the next byte
  decides. Neighbours that agree over the whole length are then compared byte
  by byte, so a collision of polynomial hashes can never remove text.

An anchor with very many different surroundings is not sorted in one task: its
strings are counted by digest instead, which Spark combines before it shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockroom.llm.corpus import saved

# Base of the polynomial hashes (arithmetic modulo 2**64), its inverse, and a
# multiplier that spreads hashes before the smallest is chosen.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPREAD = np.uint64(0xD6E8FEB86659FD93)

# The share of a string's length that its anchor has.
ANCHOR_SHARE = 0.3

# Strings looked at together, so that a very long text needs little memory. The
# place of an anchor is kept in the low bits of its hash.
PIECE = 1 << 20
PLACE_BITS = np.uint64(22)

# Surroundings handed to one sorting task, and the most that one anchor may add.
STRINGS_PER_TASK = 10_000
SORTED_PER_ANCHOR = 5_000

RUNS = "key binary, start int, width int, lead int, anchor long, union long"
RANGES = "key binary, first int, last int"


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE, dtype=np.uint64), np.full(size, INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Hashes:
    """Hashes of any substring of ``data`` from one pass over it."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(1 << (len(data) + 1).bit_length())
        terms = (data.astype(np.uint64) + np.uint64(1)) * up[: len(data)]
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + size] - self.sums[start]) * self.down[start]


def _digests(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    view = memoryview(data)
    found = [blake2b(view[a : a + n], digest_size=8).digest() for a, n in zip(start.tolist(), size.tolist(), strict=True)]
    return np.frombuffer(b"".join(found), dtype=np.uint64)


def find_runs(data: np.ndarray, length: int, digests: bool = True) -> tuple[np.ndarray, ...]:
    """The runs of one text: start, number of strings, lead, hash of the anchor, digest of the whole run.

    String ``start + i`` of a run covers ``length`` bytes from there; the anchor
    begins ``lead`` bytes behind ``start``. The digests can be left out.
    """
    size = max(1, int(length * ANCHOR_SHARE))
    found = []
    for offset in range(0, len(data) - length + 1, PIECE):
        part = data[offset : offset + PIECE + length - 1]
        hashes = Hashes(part)
        grams = hashes.of(np.arange(len(part) - size + 1), size)
        mixed = grams * SPREAD
        mixed = (mixed ^ (mixed >> np.uint64(32))) * SPREAD
        # Smallest hash in each string, the leftmost among equals.
        low = (mixed >> PLACE_BITS << PLACE_BITS) | np.arange(len(mixed), dtype=np.uint64)
        span, reach = length - size + 1, 1
        while reach * 2 <= span:
            low, reach = np.minimum(low[:-reach], low[reach:]), reach * 2
        if reach < span:
            low = np.minimum(low[: reach - span], low[span - reach :])
        place = (low & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
        start = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        width = np.diff(np.concatenate([start, [len(place)]]))
        anchor = place[start]
        found.append((start + offset, width, anchor - start, grams[anchor]))
        if digests:
            found[-1] += (_digests(part, start, width + length - 1),)
    if not found:
        return tuple(np.zeros(0, dtype=np.uint64) for _ in range(5 if digests else 4))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _text_runs(texts: DataFrame, length: int) -> DataFrame:
    """The runs of every text in ``texts`` (``key`` and ``text``, both binary)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = [], []
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                if len(data) >= length:
                    found.append(find_runs(data, length))
                    keys += [key.as_py()] * len(found[-1][0])
            if found:
                start, width, lead, anchor, union = (np.concatenate(c) for c in zip(*found, strict=True))
                columns = [start.astype(np.int32), width.astype(np.int32), lead.astype(np.int32)]
                columns += [anchor.view(np.int64), union.view(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.binary()), *map(pa.array, columns)],
                    names=["key", "start", "width", "lead", "anchor", "union"],
                )

    return texts.mapInArrow(run, RUNS)


def _text_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Only the anchor of every run, which is all that finding the shared ones takes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(0):
                if len(text.as_buffer()) >= length:
                    data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                    found.append(find_runs(data, length, digests=False)[3])
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], names=["anchor"])

    return texts.select("text").mapInArrow(run, "anchor long")


class Suffixes:
    """Order of suffixes of ``data`` by their first ``length`` bytes."""

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length, self.hashes = data, length, Hashes(data)

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 for each pair: how far they agree is searched by halving steps."""
        same = np.zeros(len(a), dtype=np.int64)
        step = 1 << (self.length.bit_length() - 1)
        while step:
            size = np.where(same + step <= self.length, step, 0)
            same += size * (self.hashes.of(a + same, size) == self.hashes.of(b + same, size))
            step //= 2
        at = np.minimum(same, self.length - 1)
        order = np.sign(self.data[a + at].astype(np.int16) - self.data[b + at])
        return np.where(same == self.length, 0, order)

    def sort(self, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Indices that sort each group of suffixes; ``group`` is sorted already.

        A mergesort in which all groups advance together: every suffix finds
        its place in the neighbouring sorted block by binary search.
        """
        begins = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        sizes = np.diff(np.concatenate([begins, [len(group)]]))
        first, end = np.repeat(begins, sizes), np.repeat(begins + sizes, sizes)
        order = np.arange(len(at))
        block = 1
        while True:
            i = np.flatnonzero(end - first > block)
            if not len(i):
                return order
            own = (i - first[i]) // block
            low = np.minimum(first[i] + (own ^ 1) * block, end[i])
            high = np.minimum(low + block, end[i])
            rank = low.copy()
            mine, second = at[order[i]], own % 2 == 1
            while True:
                k = np.flatnonzero(rank < high)
                if not len(k):
                    break
                middle = (rank[k] + high[k]) // 2
                other = self.compare(at[order[middle]], mine[k])
                before = (other < 0) | ((other == 0) & second[k])
                rank[k] = np.where(before, middle + 1, rank[k])
                high[k] = np.where(before, high[k], middle)
            place = first[i] + own // 2 * 2 * block + (i - first[i]) % block + rank - low
            moved = order.copy()
            moved[place] = order[i]
            order, block = moved, block * 2

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the bytes themselves agree."""
        every = np.lib.stride_tricks.sliding_window_view(self.data, self.length)
        same = [(every[a[k : k + 10_000]] == every[b[k : k + 10_000]]).all(axis=1) for k in range(0, len(a), 10_000)]
        return np.concatenate(same) if same else np.zeros(0, dtype=bool)


def repeated_strings(strings: list[bytes], anchor: np.ndarray, lead: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which strings of ``length`` bytes stand in several of the given surroundings.

    Returns the number of the surroundings and the place in them, for each
    string that also stands at the same distance from an equal anchor in others.
    """
    data = np.frombuffer(b"".join(strings), dtype=np.uint8)
    sizes = np.array([len(s) for s in strings])
    width = sizes - length + 1
    owner = np.repeat(np.arange(len(strings)), width)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(width) - width, width)
    at = (np.cumsum(sizes) - sizes)[owner] + place
    # Equal strings lie at the same distance before their anchor.
    _, number = np.unique(anchor, return_inverse=True)
    group = number[owner] * length + lead[owner] - place
    order = np.argsort(group, kind="stable")
    alone = np.bincount(np.unique(group, return_inverse=True)[1])
    order = order[np.repeat(alone, alone) > 1]
    if not len(order):
        return order, order
    suffixes = Suffixes(data, length)
    order = order[suffixes.sort(at[order], group[order])]
    a, b = order[:-1], order[1:]
    near = np.flatnonzero((group[a] == group[b]) & (suffixes.hashes.of(at[a], length) == suffixes.hashes.of(at[b], length)))
    near = near[suffixes.equal(at[a[near]], at[b[near]])]
    hit = np.zeros(len(owner), dtype=bool)
    hit[a[near]] = hit[b[near]] = True
    hit = np.flatnonzero(hit)
    return owner[hit], place[hit]


def _sorted_repeats(around: DataFrame, tasks: int, length: int) -> DataFrame:
    def sort_strings(table: pa.Table) -> pa.Table:
        lead, start = table.column("lead").to_numpy(), table.column("start").to_numpy()
        owner, place = repeated_strings(table.column("string").to_pylist(), table.column("anchor").to_numpy(), lead, length)
        single = table.column("single").to_numpy(zero_copy_only=False)[owner]
        owner, place = owner[single], place[single]
        # Neighbouring places make one range.
        new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)])[: len(owner)]
        begin = np.flatnonzero(new)
        last = np.concatenate([begin[1:], [len(owner)]])[: len(begin)] - 1
        first = (start[owner[begin]] + place[begin]).astype(np.int32)
        return pa.table(
            {"key": table.column("key").take(pa.array(owner[begin])), "first": first, "last": first + (last - begin).astype(np.int32)}
        )

    return around.withColumn("task", F.pmod("anchor", F.lit(tasks))).groupBy("task").applyInArrow(sort_strings, RANGES)


def _counted_repeats(around: DataFrame, length: int) -> DataFrame:
    """The same verdicts from the digests of all strings."""
    places = around.withColumn("place", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
    digest = F.unhex(F.md5(F.substring("string", F.col("place") + 1, F.lit(length))))
    strings = places.select("key", "single", (F.col("start") + F.col("place")).alias("first"), digest.alias("digest"))
    twice = strings.groupBy("digest").count().where("count > 1").select("digest")
    return strings.where("single").join(twice, "digest", "left_semi").select("key", "first", F.col("first").alias("last"))


def _key(text: Column) -> Column:
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """For each text, the places ``first`` to ``last`` whose strings are repeated.

    ``texts`` has ``key`` (equal for equal texts) and ``text``, both binary, and
    one row for every place where the text stands.
    """
    often = _text_anchors(texts, length).groupBy("anchor").count().where("count > 1").select("anchor")
    shared = saved(_text_runs(texts, length).join(often, "anchor"))
    strings = saved(
        shared.groupBy("anchor", "union").agg(
            F.count("*").alias("n"), F.min(F.struct("key", "start", "width", "lead")).alias("run")
        )
    )
    whole = shared.join(strings.where("n > 1").select("anchor", "union"), ["anchor", "union"], "left_semi").select(
        "key", F.col("start").alias("first"), (F.col("start") + F.col("width") - 1).alias("last")
    )

    # What stands around an anchor differs: fetch one text for each variant.
    variants = strings.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    wanted = strings.join(variants, "anchor").select("run.*", "anchor", "variants", (F.col("n") == 1).alias("single"))
    wanted = wanted.groupBy("key").agg(F.collect_list(F.struct(*[c for c in wanted.columns if c != "key"])).alias("wanted"))
    distinct = texts.groupBy("key").agg(F.first("text").alias("text"))
    around = saved(
        distinct.join(wanted, "key")
        .select("key", "text", F.explode("wanted").alias("run"))
        .select("key", "run.*", F.substring("text", F.col("run.start") + 1, F.col("run.width") + length - 1).alias("string"))
    )
    few = F.col("variants") <= SORTED_PER_ANCHOR
    tasks = around.where(few).count() // STRINGS_PER_TASK + 1
    return whole.union(_sorted_repeats(around.where(few), tasks, length)).union(_counted_repeats(around.where(~few), length))


def _cut(text: memoryview, first: np.ndarray, last: np.ndarray, length: int) -> tuple[list[dict[str, int]], bytes]:
    """The removed spans of a text, as long as they get, and the bytes that stay."""
    order = np.argsort(first, kind="stable")
    first, end = first[order], np.maximum.accumulate(last[order] + length)
    opens = np.concatenate([[True], first[1:] > end[:-1]])
    starts, ends = first[opens].tolist(), end[np.concatenate([opens[1:], [True]])].tolist()
    kept = b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)], strict=True))
    return [{"start": a, "end": b} for a, b in zip(starts, ends, strict=True)], kept


def drop_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the bytes that lie in a repeated string of ``length`` bytes.

    Columns: the id, ``removed`` (array of start and end, in UTF-8 bytes of the
    given text; touching spans are one) and ``kept`` (binary, since a cut may
    split a character). Strings are judged on the given texts, and all copies of
    a repeated string go, the first included. Rows are documents of their own
    even when they repeat an id, so repeated rows lose everything once they are
    long enough. A null text counts as empty; texts under ``length`` bytes stay.
    Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col), text.alias("text")).withColumn("key", _key(F.col("text")))
    found = repeated_ranges(texts.select("key", "text"), length)
    ranges = found.groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))
    joined = texts.join(ranges, "key", "left").select(id_col, "text", "ranges")
    schema = StructType([joined.schema[0], *StructType.fromDDL("removed array<struct<start: int, end: int>>, kept binary")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, ranges in zip(batch.column(1), batch.column(2), strict=True):
                spans, rest = [], text.as_buffer()
                if ranges.is_valid:
                    first, last = (ranges.values.field(i).to_numpy() for i in (0, 1))
                    spans, rest = _cut(memoryview(rest), first, last, length)
                removed.append(spans)
                kept.append(rest)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    pa.array([bytes(k) for k in kept], pa.binary()),
                ],
                names=schema.names,
            )

    return joined.mapInArrow(run, schema)
