"""Matching the tokens that two tokenizers make of the same texts.

Both token sequences cover the same bytes, so the places where tokens of both
end together cut a text into groups. Mostly one token faces one: the two lists
of ends then agree at a constant index shift. Such stretches are jumped by
comparing slices of doubling length; where the ends differ, both lists advance
until they meet, which settles the group and gives the next shift.

Tokens of the two sides whose bytes overlap are linked. How many documents hold
a link tells which token of one vocabulary stands for a token of the other.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.corpus import chunks, map_texts, saved
from stockroom.llm.pieces import SPACE, read_model

# How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# tiktoken runs out of stack on about a million spaces in a row; texts longer than
# this go to the tokenizers library, which gives the same ids more slowly.
LONG_TEXT = 200_000

# Characters aligned at once inside a task, and linked pairs sent to all tasks at once.
ALIGNED_CHARS = 500_000
PAIRS_AT_ONCE = 1 << 20


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes follow
    from U+0100 on.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def byte_level_encoding(spec: bytes):
    """A byte-level BPE tokenizer file as a tiktoken encoding, without special tokens.

    tiktoken merges by id, so the file's merges must be in the order of their
    ids, as they are where the vocabulary was built by merging.
    """
    import tiktoken

    model, of_byte = json.loads(spec)["model"], byte_characters()
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    ids = [model["vocab"][m] for m in merged]
    if ids != sorted(ids) or not of_byte.keys() <= model["vocab"].keys():
        raise ValueError("not a byte-level vocabulary in merge order")
    ranks = {bytes(of_byte[c] for c in token): model["vocab"][token] for token in {*of_byte, *merged}}
    return tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=1)
def long_text_tokenizer(spec: bytes):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec.decode())
    tokenizer.encode_special_tokens = True
    return tokenizer


@lru_cache(maxsize=1)
def piece_processor(model: bytes):
    """A SentencePiece processor, and the bytes that each of its ids stands for."""
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    written = [
        bytes([int(sp.id_to_piece(i)[3:-1], 16)]) if sp.is_byte(i) else sp.id_to_piece(i).replace(SPACE, " ").encode()
        for i in range(sp.vocab_size())
    ]
    return sp, written


def inner_tokens(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Indices of the tokens of each side behind which no group ends.

    ``a`` and ``b`` are the ends of the tokens; both start at 0 and have the
    same last end.
    """
    inner_a: list[int] = []
    inner_b: list[int] = []
    i, shift, count = 0, 0, len(a)
    while i < count:
        step = 1
        while i < count and a[i : i + step] == b[i + shift : i + shift + step]:
            i += step
            step *= 2
        while step > 1 and i < count:
            step //= 2
            if a[i : i + step] == b[i + shift : i + shift + step]:
                i += step
        if i >= count:
            break
        j = i + shift
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                inner_a.append(i)
                i += 1
                x = a[i]
            else:
                inner_b.append(j)
                j += 1
                y = b[j]
        i += 1
        shift = j + 1 - i
    return inner_a, inner_b


class Aligner:
    """Aligns texts under a byte-level vocabulary (a) and a SentencePiece one (b)."""

    def __init__(self, spec: bytes, model: bytes):
        self.spec, self.encoding = spec, byte_level_encoding(spec)
        self.processor, self.written = piece_processor(model)
        self.n_pieces = len(self.written)
        self.size_b = np.array([len(w) for w in self.written])
        self.size_a = np.array([len(t) for t in self._tokens()])
        # Every id as text, with each mark that may follow it.
        most = max(len(self.size_a), self.n_pieces)
        self.lines = np.array([[b"%d%s" % (i, mark) for i in range(most)] for mark in (b",", b"|", b";")], dtype=object)

    def _tokens(self) -> list[bytes]:
        tokens = [b""] * (self.encoding.max_token_value + 1)
        for token in self.encoding.token_byte_values():
            tokens[self.encoding.encode_single_token(token)] = token
        return tokens

    def _byte_level_ids(self, text: str) -> list[int]:
        if len(text) > LONG_TEXT:
            return long_text_tokenizer(self.spec).encode(text, add_special_tokens=False).ids
        return self.encoding.encode_ordinary(text)

    def encode(self, texts: Sequence[str | None]) -> tuple[list[np.ndarray], list[list[int]]]:
        """The ids of both sides; none for a text that the pieces cannot spell out."""
        pieces = self.processor.encode([t or "" for t in texts], num_threads=1)
        ids_a, ids_b = [], []
        for text, ids in zip(texts, pieces, strict=True):
            spelled = b"".join(map(self.written.__getitem__, ids))
            if text and spelled == b" " + text.encode():
                ids_a.append(np.array(self._byte_level_ids(" " + text), dtype=np.int64))
                ids_b.append(ids)
            else:
                ids_a.append(np.zeros(0, dtype=np.int64))
                ids_b.append([])
        return ids_a, ids_b

    def align(self, texts: Sequence[str | None]) -> list[tuple[np.ndarray, ...] | list]:
        """Token, group and link counts, the groups, and each text's distinct links.

        The texts are aligned as one long sequence: a text's last tokens end
        together, so no group spans two texts.
        """
        by_text_a, by_text_b = self.encode(texts)
        n_a, n_b = np.array([len(x) for x in by_text_a]), np.array([len(x) for x in by_text_b])
        a = np.concatenate([np.zeros(0, dtype=np.int64), *by_text_a])
        b = np.array([i for ids in by_text_b for i in ids], dtype=np.int64)
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        inner_a, inner_b = inner_tokens(ends_a.tolist(), ends_b.tolist())
        cut_a, cut_b = np.ones(len(a), dtype=bool), np.ones(len(b), dtype=bool)
        cut_a[inner_a] = cut_b[inner_b] = False
        text_of_a = np.repeat(np.arange(len(texts)), n_a)
        n_groups = np.bincount(text_of_a[cut_a], minlength=len(texts))

        # One link for each stretch of bytes between neighbouring ends of either side.
        total = int(ends_a[-1]) if len(a) else 0
        is_end = np.zeros((2, total + 1), dtype=np.int64)
        is_end[0, ends_a] = is_end[1, ends_b] = 1
        stretch = np.flatnonzero(is_end.any(axis=0)) - 1
        of_a, of_b = (np.cumsum(side)[stretch] for side in is_end)
        text = text_of_a[of_a]
        every = len(self.size_a) * self.n_pieces
        links, times = np.unique(text * every + a[of_a] * self.n_pieces + b[of_b], return_counts=True)
        bounds = np.searchsorted(links, np.arange(len(texts) + 1) * every).astype(np.int32)
        pairs = pa.ListArray.from_arrays(bounds, links % every), pa.ListArray.from_arrays(bounds, times.astype(np.int32))
        return [n_a, n_b, n_groups, np.bincount(text, minlength=len(texts)), self._written_groups(a, b, cut_a, cut_b, n_a + n_b), *pairs]

    def _written_groups(self, a, b, cut_a, cut_b, sizes) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        before_a, before_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b  # group of each token
        upto_a, upto_b = np.flatnonzero(cut_a) + 1, np.concatenate([[0], np.flatnonzero(cut_b) + 1])
        parts = np.empty(len(a) + len(b), dtype=object)
        parts[np.arange(len(a)) + upto_b[before_a]] = self.lines[np.where(cut_a, 1, 0), a]
        parts[np.arange(len(b)) + upto_a[before_b]] = self.lines[np.where(cut_b, 2, 0), b]
        parts, ends = parts.tolist(), np.cumsum(sizes).tolist()
        return [b"".join(parts[i:j])[:-1].decode() for i, j in zip([0, *ends], ends)]


def align_texts(
    docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The tokens of each text under two vocabularies, matched by the bytes they cover.

    ``byte_level_path`` is a byte-level BPE file of the tokenizers library (side
    a), ``piece_path`` a SentencePiece model (side b). Both encode the text with a
    space in front and without special tokens. Columns: the id; ``n_a``,
    ``n_b``, ``n_groups`` and ``n_links``; ``groups``, the ids as
    ``a1,a2|b1;a3|b2,b3``; and the distinct ``pairs`` of linked ids (a * number of
    pieces + b) with their ``times``. A text has no tokens when it is null or
    empty, or when its pieces spell another text, as with U+2581 in it. Repeated
    rows each get a row; other columns of ``docs`` are ignored.
    """
    spec, model = read_model(byte_level_path), read_model(piece_path)

    def make():
        aligner = Aligner(spec, model)

        def run(texts):
            columns = [aligner.align(texts[part]) for part in chunks(texts, ALIGNED_CHARS)]
            return [
                pa.concat_arrays(c) if isinstance(c[0], pa.Array) else [x for part in c for x in part]
                for c in zip(*columns, strict=True)
            ]

        return run

    columns = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
    return map_texts(docs, columns, make, id_col, text_col)


def weigh_links(aligned: DataFrame, piece_path: str, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Judge each row's links by how many rows of the table hold the same link.

    Adds ``n_best``, the links that no other link of their a-side token beats,
    and ``count_sum``, the summed counts of all links; ``pairs`` and ``times``
    go. ``piece_path`` is the one given to ``align_texts``. The counts of at most about ``pairs_at_once`` pairs go to the tasks at a
    time, and each such part takes one pass over the pairs of all rows.
    """
    n_pieces = len(piece_processor(read_model(piece_path))[1])
    rows = saved(aligned.withColumn("_row", F.monotonically_increasing_id()))
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = saved(counts.withColumn("a", F.expr(f"pair div {n_pieces}")))
    best = counts.groupBy("a").agg(F.max("n").alias("most"))
    # The lowest bit says whether the pair is a best one.
    marked = saved(counts.join(best, "a").select("pair", (F.col("n") * 2 + (F.col("n") == F.col("most")).cast("int")).alias("n")))
    parts = math.ceil(marked.count() / pairs_at_once) or 1

    sums = None
    for part in range(parts):
        mine = F.pmod(F.xxhash64("pair"), F.lit(parts)) == part
        links = rows.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
        links = links.select("_row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
        held = (links.where(mine) if parts > 1 else links).join(F.broadcast(marked.where(mine)), "pair")
        found = held.groupBy("_row").agg(
            F.sum(F.col("times") * F.col("n").bitwiseAND(F.lit(1))).alias("n_best"),
            F.sum(F.col("times") * F.shiftright("n", 1)).alias("count_sum"),
        )
        sums = found if sums is None else sums.union(found)
    sums = sums.groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop("pairs", "times").join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
