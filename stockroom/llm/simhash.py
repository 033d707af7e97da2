"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are joined with themselves as a binary trie: pairs of nodes are
walked down together, the bits in which they differ add up, and a pair is
dropped once it has more of them than allowed.

Two fingerprints that differ in at most ``b`` bits differ in at most ``b // 3``
within one of three parts of the fingerprint. The trie is therefore walked
three times, each time with another part in front and that smaller budget for
it, which prunes nearly everything near the top and loses nothing.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.components import connected_components, merge_labels
from stockroom.llm.corpus import map_texts, saved

SEED = 42
BITS = 64

# The fingerprint's parts that come first in turn: rotation to the left, width.
PARTS = ((0, 21), (21, 21), (42, 22))

# Fingerprints under one trie branch handed to a task, on average, and the
# node pairs walked at once.
BRANCH_SIZE = 20_000
PAIRS_AT_ONCE = 1_000_000


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number.

    A bit is set when more than half of the shingles' XXH64 values have it.
    A-Z is lower-cased; words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :])]
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 50_000):
        block = np.array(hashes[at : at + 50_000], dtype=">u8")
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and ``fingerprint`` (long)."""
    return map_texts(
        docs, "fingerprint long", lambda: lambda texts: [[fingerprint(t, shingle) for t in texts]], id_col, text_col
    )


def _class_breaks(labels: np.ndarray) -> np.ndarray:
    """For each place, how often the class has changed up to there; equal over a range of one class."""
    return np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])


def _linked(values: np.ndarray, home: np.ndarray, max_bits: int, part_bits: int, width: int) -> np.ndarray:
    """Class labels of sorted fingerprints, joined where they are close enough.

    A node of the trie is a range of the sorted array: the values that share
    their leading bits. ``home`` marks the fingerprints that belong to this
    branch; two visitors from other branches are compared elsewhere.

    Neighbours in sorted order are joined first, and two nodes whose values
    are all in one class already are not walked further. A cluster of many
    different fingerprints therefore takes far fewer steps than it has pairs.
    """
    labels = np.arange(len(values))
    near = np.flatnonzero(np.bitwise_count(values[1:] ^ values[:-1]) <= max_bits)
    merge_labels(labels, near, near + 1)
    breaks = _class_breaks(labels)
    # zeros[d][i]: how many of the first i values have bit d (from the top) unset
    zeros = [
        np.concatenate([[0], np.cumsum((values >> np.uint64(BITS - 1 - d)) & np.uint64(1) == 0)]) for d in range(BITS)
    ]
    homes = np.concatenate([[0], np.cumsum(home)])
    whole = np.array([[0], [len(values)], [0], [len(values)], [0]])
    stack = [(0, whole)]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a, a_end, b, b_end, bits = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        if leaves.any():
            x, y = a[leaves], b[leaves]
            near = np.bitwise_count(values[x] ^ values[y]) <= max_bits
            merge_labels(labels, x[near], y[near])
            breaks = _class_breaks(labels)
            a, a_end, b, b_end, bits = pairs[:, ~leaves]
        if depth == BITS or not len(a):
            continue
        a_mid = a + zeros[depth][a_end] - zeros[depth][a]
        b_mid = b + zeros[depth][b_end] - zeros[depth][b]
        same = a == b  # a node with itself: its two halves meet once, not twice
        below = np.concatenate(
            [
                [a, a_mid, b, b_mid, bits],
                [a_mid, a_end, b_mid, b_end, bits],
                [a, a_mid, b_mid, b_end, bits + 1],
                np.array([a_mid, a_end, b, b_mid, bits + 1])[:, ~same],
            ],
            axis=1,
        )
        a, a_end, b, b_end, bits = below
        keep = (a_end > a) & (b_end > b) & (bits <= (part_bits if depth < width else max_bits))
        keep &= (homes[a_end] > homes[a]) | (homes[b_end] > homes[b])
        below = below[:, keep]
        a, a_end, b, b_end, _ = below
        joined = (labels[a] == labels[b]) & (breaks[a] == breaks[a_end - 1]) & (breaks[b] == breaks[b_end - 1])
        stack.append((depth + 1, below[:, ~joined]))
    return labels


def _top_bits(value: Column, n: int) -> Column:
    return F.shiftrightunsigned(value, BITS - n) if n else F.lit(0).cast("long")


def near_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints up to ``max_bits`` apart.

    ``distinct`` holds each fingerprint once in its only column. The links
    have the same connected components as all close pairs, but a task gives at
    most one per fingerprint it holds, however many lie close together.
    """
    (name,) = distinct.columns
    part_bits = max_bits // len(PARTS)
    count = distinct.count()
    depth = min(PARTS[0][1], max(0, (count // BRANCH_SIZE).bit_length()))
    masks = [sum(1 << i for i in flips) for n in range(part_bits + 1) for flips in combinations(range(depth), n)]
    found = None
    for turn, width in PARTS:
        value = F.col(name)
        if turn:
            value = F.shiftleft(value, turn).bitwiseOR(F.shiftrightunsigned(value, BITS - turn))
        dealt = (
            distinct.select(value.alias("value"))
            .select("value", _top_bits(F.col("value"), depth).alias("own"), F.explode(F.lit(masks).cast("array<long>")).alias("mask"))
            # A fingerprint visits only lower branches: each pair of branches meets once.
            .select("value", F.col("own").bitwiseXOR(F.col("mask")).alias("branch"), "own")
            .where("branch <= own")
            .select(F.lit(turn).alias("turn"), "branch", (F.col("branch") == F.col("own")).alias("home"), "value")
        )
        found = dealt if found is None else found.union(dealt)
    widths = dict(PARTS)

    def join_branch(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        turn = key[0].as_py()
        values = table.column("value").to_numpy().view(np.uint64)
        order = np.argsort(values)
        values, home = values[order], table.column("home").to_numpy()[order]
        labels = _linked(values, home, max_bits, part_bits, widths[turn])
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        if turn:
            values = (values >> np.uint64(turn)) | (values << np.uint64(BITS - turn))
        return pa.table({"a": values[linked].view(np.int64), "b": values[labels[linked]].view(np.int64)})

    return found.groupBy("turn", "branch").applyInArrow(join_branch, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's ``fingerprint`` (long) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id reachable over links, the
    document's own included. Texts without words share fingerprint 0 and are
    linked like any others. Rows that repeat an id each get a row. A null id
    is never a component's id unless the component has no other.
    """
    marked = saved(fingerprints(docs, shingle, id_col, text_col))
    distinct = saved(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first")))
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without all but the smallest id of each near-duplicate group.

    Rows that repeat the id that stays all stay, as do rows without an id.
    """
    found = near_duplicates(docs, shingle, max_bits, id_col, text_col)
    extra = found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_extra_id")).distinct()
    return docs.join(extra, docs[id_col] == extra["_extra_id"], "left_anti")
