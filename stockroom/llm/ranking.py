"""Ranked lexical search: the best documents for each query text.

Documents become vectors over the terms that the queries use, and a document's
score for a query is the product of two vectors. Both sides are kept in trees
whose nodes hold the largest value of each coordinate below them. The product
of two such nodes bounds every score between their members, so a pair of nodes
is left out once its bound lies below the weakest of the best scores that its
queries already have. Nothing that could still enter a result is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from stockroom.llm.corpus import alnum_words, map_texts, saved

# Parameters of the weighting, in the whole numbers that it is computed in:
# term weights in thousandths, saturation 1.2, a quarter of length normalisation.
UNIT = 1000
SATURATION = 12
LENGTH_PERCENT = 25

# Queries searched in one pass over the documents, children of a tree node, and
# documents under one root.
QUERIES_AT_ONCE = 1000
FANOUT = 8
DOCS_PER_TREE = FANOUT**3


def term_weight(n_docs: int, holding: int) -> int:
    return math.floor(UNIT * math.log((2 * n_docs + 2) / (2 * holding + 1)))


def _levels(leaves: np.ndarray) -> list[np.ndarray]:
    """A tree over the rows: the rows, then the coordinate maxima of each FANOUT of the level below."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append(np.maximum.reduceat(below, np.arange(0, len(below), FANOUT), axis=0))
    return levels


class Search:
    """The best ``k`` documents of each query among those shown to it."""

    def __init__(self, queries: np.ndarray, k: int):
        """``queries`` has a row of whole non-negative term weights for each query."""
        # Queries with the same rare term share a branch, which keeps its maxima low.
        self.order = np.argsort(queries.argmax(axis=1), kind="stable")
        self.queries = _levels(queries[self.order])
        self.k = k
        self.best: list[list[tuple]] = [[] for _ in queries]  # heaps, the weakest first
        self.weakest = np.zeros(len(queries))  # score to reach; 0 while a query has fewer than k

    def add(self, vectors: np.ndarray, doc_ids: list[int | None]) -> None:
        """Look at more documents; a row of ``vectors`` has its share in each term's score."""
        order = np.argsort(self._rarest(vectors), kind="stable")
        docs, ids = _levels(vectors[order]), [doc_ids[i] for i in order]
        top_q, top_d = len(self.queries) - 1, len(docs) - 1
        self._visit(top_q, np.arange(len(self.queries[top_q])), docs, top_d, np.arange(len(docs[top_d])), ids)

    def _rarest(self, vectors: np.ndarray) -> np.ndarray:
        """The term in which each document matters most to some query."""
        return (vectors * self.queries[-1][0]).argmax(axis=1)

    def _visit(self, q_level: int, q: np.ndarray, docs: list[np.ndarray], d_level: int, d: np.ndarray, ids: list) -> None:
        """Bound all pairs of the given nodes and go on below those that may matter."""
        bounds = self.queries[q_level][q] @ docs[d_level][d].T
        if q_level == d_level == 0:
            for row, column in zip(*np.nonzero((bounds > 0) & (bounds >= self.weakest[q][:, None]))):
                self._offer(int(q[row]), int(bounds[row, column]), ids[d[column]])
            return
        span = FANOUT**q_level
        floor = np.array([self.weakest[i * span : (i + 1) * span].min() for i in q])
        rows, columns = np.nonzero((bounds > 0) & (bounds >= floor[:, None]))
        # The most promising pairs first: they raise what the others must reach.
        for at in np.argsort(-bounds[rows, columns], kind="stable"):
            i, j = int(q[rows[at]]), int(d[columns[at]])
            if bounds[rows[at], columns[at]] < self.weakest[i * span : (i + 1) * span].min():
                continue
            below_q, next_q = self._children(self.queries, q_level, i)
            below_d, next_d = self._children(docs, d_level, j)
            self._visit(next_q, below_q, docs, next_d, below_d, ids)

    @staticmethod
    def _children(levels: list[np.ndarray], level: int, node: int) -> tuple[np.ndarray, int]:
        if not level:
            return np.array([node]), 0
        return np.arange(node * FANOUT, min((node + 1) * FANOUT, len(levels[level - 1]))), level - 1

    def _offer(self, query: int, score: int, doc_id: int | None) -> None:
        # Among equal scores the smaller id is the better one, and a missing id the worst.
        entry, heap = (score, -math.inf if doc_id is None else -doc_id), self.best[query]
        if len(heap) < self.k:
            heappush(heap, entry)
        elif entry > heap[0]:
            heapreplace(heap, entry)
        if len(heap) == self.k:
            self.weakest[query] = heap[0][0]

    def found(self) -> Iterator[tuple[int, int | None, int]]:
        """Query number, document id and score of each result."""
        for at, heap in enumerate(self.best):
            for score, key in heap:
                yield int(self.order[at]), None if key == -math.inf else -key, score


def _shares(n_terms: int, counts: np.ndarray, n_docs: int, n_total: int) -> np.ndarray:
    """What each term of a document adds to a score, before the term's weight."""
    norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n_terms * n_docs // n_total
    return 10**9 * counts // (UNIT * counts + SATURATION * norm)


def _search_block(docs: DataFrame, queries: list[list[bytes]], k: int, id_col: str, text_col: str) -> DataFrame:
    terms = {t: i for i, t in enumerate(sorted({t for q in queries for t in q}))}

    def make():
        def count(texts):
            totals, found, times = [], [], []
            for text in texts:
                words = alnum_words(text)
                mine = np.array([terms[w] for w in words if w in terms], dtype=np.int32)
                term, n = np.unique(mine, return_counts=True)
                totals.append(len(words))
                found.append(term)
                times.append(n)
            return totals, found, times

        return count

    # The texts are split once; what follows reads only the terms that the queries use.
    vectors = saved(map_texts(docs, "n_terms long, terms array<int>, times array<long>", make, id_col, text_col))
    n_docs, n_total = vectors.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator())
    # Exact in floating point as long as no score can pass 2**53.
    weights = np.zeros((len(queries), max(1, len(terms))), dtype=np.int64)
    for i, query in enumerate(queries):
        for term in query:
            weights[i, terms[term]] += term_weight(n_docs, holding.get(terms[term], 0))
    exact = int(weights.sum(axis=1).max(initial=0)) * 10**9 // UNIT < 2**53
    weights = weights.astype(np.float64 if exact else np.int64)

    schema = StructType([StructField("query", IntegerType()), vectors.schema[id_col], StructField("score", LongType())])
    types = to_arrow_schema(schema).types

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Search(weights, k)
        for batch in batches:
            ids, totals = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for start in range(0, len(ids), DOCS_PER_TREE):
                part = range(start, min(start + DOCS_PER_TREE, len(ids)))
                rows = np.zeros((len(part), weights.shape[1]), dtype=weights.dtype)
                for row, i in enumerate(part):
                    found, times = batch.column(2)[i].values.to_numpy(), batch.column(3)[i].values.to_numpy()
                    if len(found):
                        rows[row, found] = _shares(totals[i], times, n_docs, n_total)
                best.add(rows, ids[part.start : part.stop])
        columns = zip(*best.found(), strict=True) if any(best.best) else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=schema.names)

    return vectors.mapInArrow(search, schema)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
) -> DataFrame:
    """The ``k`` documents with the highest scores for each query text.

    ``queries`` has ``query_id_col`` and ``text_col``. Terms are words of letters,
    digits and non-ASCII characters, with A-Z in lower case. Columns: the query's
    id, ``rank`` from 1, the document's id and ``score`` (BM25 in whole numbers,
    above 0; equal scores by document id, missing ids last). Repeated query rows
    count once; different texts under one id are searched each for itself.
    Repeated documents each take a rank. A null text has no terms.
    """
    asked = queries.select(query_id_col, F.coalesce(text_col, F.lit("")).alias("_text")).distinct()
    blocks = asked.count() // QUERIES_AT_ONCE + 1
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("_text"), F.lit(blocks)) == block).collect()
        schema = StructType([StructField("query", IntegerType()), asked.schema[0]])
        names = docs.sparkSession.createDataFrame([(i, row[0]) for i, row in enumerate(rows)], schema)
        best = _search_block(docs, [alnum_words(row[1]) for row in rows], k, id_col, text_col)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last(id_col))
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        named = best.join(F.broadcast(names), "query").select(query_id_col, "rank", id_col, "score")
        found = named if found is None else found.union(named)
    return found
