"""Encoding texts as SentencePiece ids and decoding ids back to text.

The distinct words of a batch are encoded together: words of equal length
advance side by side, one character position at a time, as rows of numpy
arrays. At each position every substring that ends there is a candidate last
piece. Substring hashes are looked up among the sorted hashes of the pieces,
and the best candidate's length is stored as the backpointer.

A byte-pair encoding has one property that makes this search exact: it is the
only sequence of pieces in which every two neighbours, joined and encoded
again, stay as they are. A candidate therefore scores its length when it may
follow the best last piece of the prefix before it, and nothing otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from stockroom.llm.corpus import map_texts
from stockroom.llm.pieces import SPACE, Vocabulary, merge, read_model, read_vocabulary, words

# Base of the substring hashes (arithmetic modulo 2**64) and a multiplier
# that spreads keys over table slots; both are arbitrary odd numbers.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)

# Slots of the table that says which hashes may be pieces, and of the table of
# neighbour verdicts (8 bytes each; a newer verdict replaces an older one).
_FILTER_BITS = 22
_PAIR_BITS = 22

# Characters of words encoded side by side.
CELLS_AT_ONCE = 4_000_000

# Memory that a worker spends on words it has seen, before it starts afresh, and
# what one word takes besides its characters.
REMEMBERED_BYTES = 150_000_000
WORD_BYTES = 250


def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys * _SPREAD) >> np.uint64(64 - bits)


def _characters(texts: Sequence[str], length: int) -> np.ndarray:
    joined = "".join(texts).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, dtype="<u4").reshape(len(texts), length).astype(np.uint64)


class WordEncoder:
    """Encodes distinct words by the pieces of one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        # A piece that its own encoding would split can never be produced.
        pieces = [p for p in vocabulary.ids if len(p) == 1 or merge(p, vocabulary.ranks)[0][0] == p]
        self.longest = max(map(len, pieces))
        keys = np.zeros(len(pieces), dtype=np.uint64)
        for n in {len(p) for p in pieces}:
            rows = [i for i, p in enumerate(pieces) if len(p) == n]
            for column in _characters([pieces[i] for i in rows], n).T:
                keys[rows] = keys[rows] * _BASE + column + np.uint64(1)
        order = np.argsort(keys)
        if len(np.unique(keys)) != len(keys):
            raise ValueError("two pieces share a hash")
        self.keys = keys[order]
        self.pieces = [pieces[i] for i in order]
        self.ids = np.array([vocabulary.ids[p] for p in self.pieces], dtype=np.int64)
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[_slots(self.keys, _FILTER_BITS)] = True
        self.verdicts = np.zeros(1 << _PAIR_BITS, dtype=np.uint64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of the piece with each hash, -1 where there is none."""
        found = np.full(len(hashes), -1, dtype=np.int64)
        rows = np.flatnonzero(self.maybe[_slots(hashes, _FILTER_BITS)])
        if len(rows):
            at = np.minimum(np.searchsorted(self.keys, hashes[rows]), len(self.keys) - 1)
            found[rows] = np.where(self.keys[at] == hashes[rows], at, -1)
        return found

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether encoding two joined pieces gives the same two pieces again."""
        # The key of a pair is never 0, and its lowest bit holds the verdict.
        pairs = ((left * len(self.pieces) + right + 1) * 2).astype(np.uint64)
        slots = _slots(pairs, _PAIR_BITS)
        stored = self.verdicts[slots]
        verdict = (stored & np.uint64(1)).astype(bool)
        unknown = np.flatnonzero((stored & ~np.uint64(1)) != pairs)
        if len(unknown):
            new, back = np.unique(pairs[unknown], return_inverse=True)
            answers = np.zeros(len(new), dtype=bool)
            for k, pair in enumerate(new.tolist()):
                a, b = divmod(pair // 2 - 1, len(self.pieces))
                first, second = self.pieces[a], self.pieces[b]
                parts, _ = merge(first + second, self.vocabulary.ranks)
                answers[k] = parts[0] == first and parts[len(first)] == second
            self.verdicts[_slots(new, _PAIR_BITS)] = new + answers
            verdict[unknown] = answers[back]
        return verdict

    def encode(self, batch: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has.

        Words are given with their space marks.
        """
        by_length: dict[int, list[int]] = {}
        for i, word in enumerate(batch):
            by_length.setdefault(len(word), []).append(i)
        owners, ids = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int32)]
        for length, rows in by_length.items():
            step = max(1, CELLS_AT_ONCE // max(1, length))
            for start in range(0, len(rows), step):
                part = np.array(rows[start : start + step])
                row, found = self._equal_length([batch[i] for i in part], length)
                owners.append(part[row])
                ids.append(found)
        owner = np.concatenate(owners)
        return np.concatenate(ids)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(batch))

    def _equal_length(self, batch: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
        chars = _characters(batch, length).T.copy() + np.uint64(1)
        rows = len(batch)
        last = np.full((length + 1, rows), -1, dtype=np.int64)  # last piece of the best encoding, -1: none
        back = np.ones((length + 1, rows), dtype=np.int32)  # and its length
        # hashes[s] covers the characters from s up to the current position.
        hashes: list[np.ndarray] = []
        for end in range(1, length + 1):
            hashes = [h * _BASE + chars[end - 1] for h in hashes[-(self.longest - 1) :]] + [chars[end - 1].copy()]
            first = end - len(hashes)
            best = np.zeros(rows, dtype=np.int32)
            for k, h in enumerate(hashes):
                found = self.find(h)
                hit = np.flatnonzero((found >= 0) & (best == 0))
                if not len(hit):
                    continue
                piece, before = found[hit], last[first + k][hit]
                fits = before < 0  # at the start, or behind a character outside the vocabulary
                inner = np.flatnonzero(~fits)
                if len(inner):
                    fits[inner] = self.may_follow(before[inner], piece[inner])
                hit, piece = hit[fits], piece[fits]
                best[hit] = np.maximum(best[hit], end - first - k)
                last[end][hit] = piece
            back[end] = np.maximum(best, 1)
        return self._walk_back(batch, last, back, length)

    def _walk_back(self, batch, last, back, length) -> tuple[np.ndarray, np.ndarray]:
        """Follow the backpointers: the row and id of every piece, in text order."""
        rows = np.arange(len(batch))
        ends = np.full(len(batch), length)
        steps = []
        while len(rows):
            steps.append((rows, last[ends, rows], ends))
            ends = ends - back[ends, rows]
            rows, ends = rows[ends > 0], ends[ends > 0]
        row, piece, end = (np.concatenate(x)[::-1] for x in zip(*steps, strict=True))
        order = np.argsort(row, kind="stable")  # the steps ran from the last piece to the first
        row, piece, end = row[order], piece[order], end[order]
        ids = self.ids[piece].astype(np.int32)
        strange = np.flatnonzero(piece < 0)
        if not len(strange):
            return row, ids
        # A character outside the vocabulary is written as its UTF-8 bytes.
        written = [batch[row[k]][end[k] - 1].encode("utf-8", "surrogatepass") for k in strange]
        width = np.ones(len(row), dtype=np.int64)
        width[strange] = [len(x) for x in written]
        ids = np.repeat(ids, width)
        ids[np.repeat(piece < 0, width)] = [self.vocabulary.byte_ids[b] for x in written for b in x]
        return np.repeat(row, width), ids


class TextEncoder:
    """Encodes texts word by word and keeps the words of earlier calls."""

    def __init__(self, model: bytes):
        self.words = WordEncoder(read_vocabulary(model))
        self._forget()

    def _forget(self) -> None:
        self.size = 0
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=np.int32)
        self.bounds = np.zeros(1, dtype=np.int64)

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the bounds of each text among them."""
        split = [words(t or "") for t in texts]
        flat = list(chain.from_iterable(split))
        new = list(set(flat).difference(self.known))
        size = WORD_BYTES * len(new) + sum(map(len, new))
        if self.known and self.size + size > REMEMBERED_BYTES:
            self._forget()
            new = list(set(flat))
            size = WORD_BYTES * len(new) + sum(map(len, new))
        self.size += size
        ids, counts = self.words.encode([SPACE + w for w in new])
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.ids = np.concatenate([self.ids, ids])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(counts)])

        at = np.fromiter(map(self.known.__getitem__, flat), dtype=np.int64, count=len(flat))
        sizes = self.bounds[at + 1] - self.bounds[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        out = self.ids[np.repeat(self.bounds[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        return out, ends[np.concatenate([[0], np.cumsum([len(ws) for ws in split], dtype=np.int64)])]


@lru_cache(maxsize=2)
def text_encoder(model: bytes) -> TextEncoder:
    """The encoder of one model, shared by the tasks of a Python worker."""
    return TextEncoder(model)


def text_decoder(model: bytes):
    """A function from id sequences back to texts."""
    vocabulary = read_vocabulary(model)
    written = {i: p.replace(SPACE, " ").encode("utf-8") for p, i in vocabulary.ids.items()}
    written |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
    spell = written.__getitem__

    def decode(ids: Iterable[int]) -> str:
        # The first space mark was added by the encoding.
        return b"".join(map(spell, ids))[1:].decode("utf-8", "replace")

    return decode


def encode_texts(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """Token ids of each text under the byte-pair SentencePiece model at ``model_path``.

    Columns: the id, ``token_ids`` (array of int, the ids the SentencePiece
    library gives, without begin or end marks) and ``n_tokens``. With ``decode``
    there is also ``text``, the text that the ids decode to (see
    ``decode_texts``), made in the same step. A null or empty text has no ids.
    Repeated rows each get a row; other columns of ``docs`` are ignored.
    """
    model = read_model(model_path)

    def make():
        encoder, spell = text_encoder(model), text_decoder(model)

        def run(texts):
            ids, bounds = encoder.encode(texts)
            columns = [pa.ListArray.from_arrays(bounds.astype(np.int32), ids), np.diff(bounds)]
            if decode:
                ends = bounds.tolist()
                columns.append([spell(ids[i:j].tolist()) for i, j in zip(ends, ends[1:])])
            return columns

        return run

    columns = "token_ids array<int>, n_tokens long" + (", text string" if decode else "")
    return map_texts(docs, columns, make, id_col, text_col)


def decode_texts(encoded: DataFrame, model_path: str, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """The text behind each row of token ids, spaces included.

    The exact inverse of ``encode_texts``, except that it returns an empty
    text for a null one. Spaces stand for U+2581, which encoding maps to the
    same mark. All columns stay, and ``text_col`` is added in place of any column
    of that name. Null ids give an empty text.
    """
    model = read_model(model_path)
    encoded = encoded.drop(text_col)
    ids_at = encoded.columns.index(ids_col)
    schema = StructType([*encoded.schema, StructField(text_col, StringType())])

    def run(batches):
        decode = text_decoder(model)
        for batch in batches:
            # Row by row, since a batch of long texts has millions of ids.
            texts = [decode(ids.values.to_numpy().tolist() if ids.is_valid else ()) for ids in batch.column(ids_at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return encoded.mapInArrow(run, schema)
