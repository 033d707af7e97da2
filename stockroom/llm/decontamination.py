"""Finding benchmark items inside documents, also when their parts are reordered.

An item is covered by tiles: passages of at least ``min_words`` words that
stand in both texts, taken longest first and never overlapping. A document
contains an item when tiles cover at least ``coverage`` of the item's words.

Only documents that share a seed (``min_words`` consecutive words, or all words
of a shorter item) with some item are compared, and only the parts of them that seeds cover. Each document
is first screened against a bit table of all seeds, whose size is bounded
however large the benchmark is. What passes is joined with the seeds
themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockroom.llm.corpus import alnum_words, map_texts, saved

MIN_WORDS = 5
COVERAGE = 0.8

# Bits in the table of seeds (2 MB). More seeds only let more documents through
# to the join, which decides.
TABLE_BITS = 24
_BUCKET_BITS = 15  # bits in one row of Spark's bitmap aggregates

_BASE = 0x9E3779B97F4A7C15  # an arbitrary odd number for the rolling hash

# Scripts without spaces between words (Thai, Lao, Tibetan, Burmese, Khmer,
# Chinese, Japanese), whose characters count as words, and their punctuation.
_UNSPACED = re.compile(
    "([\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
    "\uff66-\uff9f\U00020000-\U0003ffff])|[\u3000-\u303f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]"
)


def _word_hashes(text: str | None) -> np.ndarray:
    if text and not text.isascii():
        text = _UNSPACED.sub(r" \1 ", text)
    words = alnum_words(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def _seeds(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words (Karp-Rabin, modulo 2**64)."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[k : k + len(out)]
    return out


def _item_seeds(words: np.ndarray, min_words: int) -> np.ndarray:
    """The seeds of an item, one for each place."""
    return _seeds(words, max(1, min(min_words, len(words))))


class _Windows:
    """Rolling hashes of the runs of free words in one text, for any length."""

    def __init__(self, words: np.ndarray, breaks: np.ndarray):
        up = np.full(len(words) + 1, _BASE, dtype=np.uint64)
        down = np.full(len(words) + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        up[0] = down[0] = 1
        self.down = np.multiply.accumulate(down)
        terms = words * np.multiply.accumulate(up)[:-1]
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(terms, dtype=np.uint64)])
        self.words = words
        self.free = np.ones(len(words), dtype=bool)
        self.breaks = breaks  # whether a word does not follow the one before it
        self._measure()

    def _measure(self) -> None:
        """For each word, how many free words stand in a row from there."""
        stops = self.breaks | ~self.free
        stops[1:] |= ~self.free[:-1]
        ends = np.append(np.flatnonzero(stops), len(stops))
        at = np.arange(len(stops))
        self.room = np.where(self.free, ends[np.searchsorted(ends, at, side="right")] - at, 0)

    def of(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all windows of free words."""
        start = np.flatnonzero(self.room >= length)
        return start, (self.sums[start + length] - self.sums[start]) * self.down[start]

    def mark(self, starts: list[int], length: int) -> None:
        for start in starts:
            self.free[start : start + length] = False
        self._measure()


def _mark_longest(doc: _Windows, item: _Windows, length: int) -> list[tuple[int, int]]:
    """Pair equal windows of one length, leftmost first, so that none overlap."""
    starts, hashes = item.of(length)
    waiting: dict[int, list[int]] = {}
    for j, value in zip(starts.tolist()[::-1], hashes.tolist()[::-1], strict=True):
        waiting.setdefault(value, []).append(j)
    taken = np.zeros(len(item.words), dtype=bool)
    starts, hashes = doc.of(length)
    shared = np.isin(hashes, item.of(length)[1])
    pairs, reach = [], 0
    for i, value in zip(starts[shared].tolist(), hashes[shared].tolist(), strict=True):
        if i < reach:
            continue
        places = waiting.get(value)
        # A place of the item that is taken stays taken.
        while places and (taken[places[-1]] or taken[places[-1] + length - 1]):
            places.pop()
        if places and np.array_equal(doc.words[i : i + length], item.words[places[-1] : places[-1] + length]):
            j = places.pop()
            taken[j : j + length] = True
            pairs.append((i, j))
            reach = i + length
        if not places:
            waiting.pop(value, None)
            if not waiting:
                break
    doc.mark([i for i, _ in pairs], length)
    item.mark([j for _, j in pairs], length)
    return pairs


def tiles(doc: Sequence[int], at: Sequence[int], item: Sequence[int], min_words: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (document word, item word, length) of each tile.

    ``at`` gives the place of each document word, since ``doc`` may leave
    words out. Each round finds the longest passage that unmarked words of both
    sides share, by halving the lengths in question and comparing rolling
    hashes, and marks all such passages (leftmost first). It ends when none is
    left. A round takes time in proportion to the two lengths, also when one
    word fills both texts.
    """
    if not len(doc) or not len(item):
        return []
    at = np.asarray(at, dtype=np.int64)
    left = _Windows(np.asarray(doc, dtype=np.uint64), np.concatenate([[True], np.diff(at) != 1]))
    right = _Windows(np.asarray(item, dtype=np.uint64), np.arange(len(item)) == 0)
    found, most = [], len(item)
    while True:
        low, most = min_words - 1, min(most, int(left.room.max()), int(right.room.max()))
        high = most
        while low < high:  # the longest length with a common window lies in low..high
            middle = (low + high + 1) // 2
            if np.isin(right.of(middle)[1], left.of(middle)[1]).any():
                low = middle
            else:
                high = middle - 1
        if low < min_words:
            return sorted(found)
        pairs = _mark_longest(left, right, low)
        found += [(int(at[i]), j, low) for i, j in pairs]
        most = low if pairs else low - 1  # equal hashes of different words end a length


def _seed_table(seeds: DataFrame) -> np.ndarray:
    """A bit for each possible top part of a seed; at most 2**TABLE_BITS bits."""
    slot = F.shiftrightunsigned("seed", 64 - TABLE_BITS) + 1
    rows = (
        seeds.select(slot.alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
        .collect()
    )
    table = np.zeros((1 << (TABLE_BITS - _BUCKET_BITS), 1 << (_BUCKET_BITS - 3)), dtype=np.uint8)
    for row in rows:
        table[row.bucket - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    return table.ravel()


def _shared_parts(docs: DataFrame, table: np.ndarray, sizes: Sequence[int], id_col: str, text_col: str) -> DataFrame:
    """Of each document that may share a seed of these sizes: the words under those seeds."""

    def make():
        def screen(texts):
            seeds, words, places = [], [], []
            for text in texts:
                own = _word_hashes(text)
                shared, covered = [], []
                for size in sizes:
                    hashes = _seeds(own, size)
                    slots = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
                    hits = np.flatnonzero((table[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1)
                    shared.append(hashes[hits])
                    covered.append((hits[:, None] + np.arange(size)).ravel())
                under = np.unique(np.concatenate(covered))
                if not len(under):
                    for column in (seeds, words, places):
                        column.append(None)
                    continue
                seeds.append(np.unique(np.concatenate(shared)).view(np.int64))
                words.append(own[under].view(np.int64))
                places.append(under)
            return seeds, words, places

        return screen

    return map_texts(docs, "seeds array<long>, words array<long>, places array<int>", make, id_col, text_col)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    coverage: float = COVERAGE,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Every document and benchmark item it contains.

    Words are runs of letters and digits, A-Z lower-cased, and single
    characters in scripts without spaces between words. Columns: the
    document's id, the item's id, ``coverage`` (share of the item's words
    under tiles) and ``tiles`` (array of document word, item word, length;
    words counted from 0). Repeated rows on either side count once. An item of
    fewer than ``min_words`` words must stand there whole; one common word is
    therefore found wherever it is used. Null and empty texts contain nothing.
    """
    items = saved(
        map_texts(
            benchmark,
            "words array<long>, seeds array<long>",
            lambda: lambda texts: (
                [_word_hashes(t).view(np.int64) for t in texts],
                [_item_seeds(_word_hashes(t), min_words).view(np.int64) for t in texts],
            ),
            item_col,
            item_text_col,
        ).select(F.col(item_col).alias("_item"), F.col("words").alias("_item_words"), "seeds")
    )
    # Tiles that cover enough words hold at least one seed for every min_words of them.
    covered = F.ceil(F.lit(coverage) * F.size("_item_words") - 1e-6)
    needed = F.ceil(covered / F.greatest(F.lit(1), F.least(F.size("_item_words"), F.lit(min_words))))
    keys = (
        items.select("_item", "_item_words", needed.alias("_needed"), F.explode("seeds").alias("seed"))
        .groupBy(F.xxhash64("_item", "_item_words").alias("_item_key"), "seed", "_needed")
        .agg(F.count("*").alias("_places"))
    )
    length = F.least(F.size("_item_words"), F.lit(min_words))
    sizes = sorted({min_words, *(r[0] for r in items.select(length).distinct().collect())} - {0})
    parts = saved(
        _shared_parts(docs, _seed_table(keys), sizes, id_col, text_col)
        .where("seeds is not null")
        .select(F.col(id_col).alias("_doc"), F.xxhash64(id_col, "words", "places").alias("_doc_key"), "*")
        .drop(id_col)
    )
    pairs = (
        parts.select("_doc_key", F.explode("seeds").alias("seed"))
        .join(keys, "seed")
        .groupBy("_doc_key", "_item_key", "_needed")
        .agg(F.sum("_places").alias("_places"))
        .where("_places >= _needed")
        .select("_doc_key", "_item_key")
    )
    both = pairs.join(
        parts.select("_doc_key", "_doc", "words", "places").dropDuplicates(["_doc_key"]), "_doc_key"
    ).join(
        items.select(F.xxhash64("_item", "_item_words").alias("_item_key"), "_item", "_item_words").dropDuplicates(
            ["_item_key"]
        ),
        "_item_key",
    )
    source = both.select("_doc", "_item", "words", "places", "_item_words")
    computed = StructType.fromDDL("coverage double, tiles array<struct<doc_word:int,item_word:int,length:int>>")
    schema = StructType([*source.select("_doc", "_item").schema, *computed])

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = to_arrow_schema(schema)
        for batch in batches:
            shares, spans = [], []
            for words, places, item in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4)), strict=True):
                doc_words, item_words = (np.array(side, dtype=np.int64).view(np.uint64) for side in (words, item))
                own = tiles(doc_words, places, item_words, min(min_words, len(item)))
                shares.append(sum(n for _, _, n in own) / len(item))
                spans.append([{"doc_word": i, "item_word": j, "length": n} for i, j, n in own])
            columns = [pa.array(shares, kinds.field(2).type), pa.array(spans, kinds.field(3).type)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=schema.names)

    found = source.mapInArrow(tile, schema).where(F.col("coverage") >= coverage)
    return found.withColumnsRenamed({"_doc": id_col, "_item": item_col})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns.

    Takes the options of ``find_benchmark_items``. Rows without an id stay.
    """
    found = find_benchmark_items(docs, benchmark, id_col=id_col, **options)
    found = found.select(F.col(id_col).alias("_found_id")).distinct()
    return docs.join(found, docs[id_col] == found["_found_id"], "left_anti")
