"""Scoring how likely a text is toxic, by the character n-grams of its words.

A word is the bag of its n-grams (with its borders marked), each with a small
vector; a text is the mean over its distinct words; a linear softmax over that
mean gives the probability. Vectors and softmax are trained together, so a new
misspelling of a known insult shares most of its n-grams and scores alike.

After training, every n-gram only matters through its vector's product with
the softmax weights. The model that scores is that one number per n-gram.
"""

from __future__ import annotations

from functools import lru_cache
from math import fsum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.corpus import chunks, map_texts

BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
SIZES = (3, 4, 5)
DIMENSIONS = 8
BATCH = 64
START = 3e-4  # of the squared gradients summed per n-gram, so rare ones move slowly

# The model is fitted on at most this many labelled texts of either class.
SAMPLE_CLEAN = 4000
SAMPLE_TOXIC = 2000

# Words after which a worker starts its table of scores afresh.
REMEMBERED_WORDS = 500_000

WORDS_AT_ONCE = 5_000  # few enough for the processor's cache

PUNCTUATION = ".,;:!?|*#$%&()[]\"'"

_BASE, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)  # arbitrary odd numbers


def text_words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of all words' n-grams, and the word that each belongs to.

    The word as a whole counts as one more n-gram. Punctuation at its ends is
    dropped, and its borders are marked.
    """
    marked = [f"<{w.strip(PUNCTUATION)}>" for w in words]
    sizes = np.array([len(m) for m in marked], dtype=np.int64)
    ends = np.cumsum(sizes)
    if not len(marked):
        return sizes, sizes
    owner = np.repeat(np.arange(len(marked)), sizes)
    chars = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    place = np.arange(len(chars)) - np.repeat(ends - sizes, sizes)
    powers = np.cumprod(np.full(sizes.max(), _BASE, dtype=np.uint64))
    hashes, owners = [np.add.reduceat(chars * powers[place], ends - sizes)], [np.arange(len(marked))]
    for n in SIZES:
        grams = np.full(max(0, len(chars) - n + 1), n, dtype=np.uint64)
        for k in range(n):
            grams = grams * _BASE + chars[k : k + len(grams)]
        inside = place[: len(grams)] + n <= sizes[owner[: len(grams)]]
        hashes.append(grams[inside])
        owners.append(owner[: len(grams)][inside])
    slots = (np.concatenate(hashes) * _SPREAD) >> np.uint64(64 - BUCKET_BITS)
    return slots.astype(np.int64), np.concatenate(owners)


class Bags:
    """Texts as bags of distinct words, and words as bags of n-grams."""

    def __init__(self, texts: list[str | None]):
        index: dict[str, int] = {}
        self.words = []
        for text in texts:
            words = [index.setdefault(w, len(index)) for w in text_words(text)]
            self.words.append(np.unique(np.array(words, dtype=np.int64)))
        words, grams, sizes = list(index), [np.zeros(0, dtype=np.int32)], [np.zeros(0, dtype=np.int64)]
        for at in range(0, len(words), WORDS_AT_ONCE):
            slots, owner = word_grams(words[at : at + WORDS_AT_ONCE])
            grams.append(slots[np.argsort(owner, kind="stable")].astype(np.int32))
            sizes.append(np.bincount(owner))
        self.grams, sizes = np.concatenate(grams), np.concatenate(sizes)
        self.starts = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def train(texts: list[str | None], labels: list[int], steps: int = 270, rate: float = 5.0, seed: int = 7) -> np.ndarray:
    """Fit vectors and softmax by AdaGrad; returns each n-gram's weight, then the bias.

    Each step takes BATCH texts, and the texts are gone through as often as
    ``steps`` need. Texts without words teach nothing and are left out.
    """
    rng = np.random.default_rng(seed)
    bags, labels = Bags(texts), np.array(labels)
    usable = np.array([i for i, own in enumerate(bags.words) if len(own)], dtype=np.int64)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)
    past_vectors, past_softmax, past_bias = np.full(BUCKETS, START), np.full(softmax.shape, 1e-6), np.full(2, 1e-6)
    for _ in range(-(-steps * BATCH // len(usable)) if len(usable) else 0):
        order = rng.permutation(usable)
        for at in range(0, len(order), BATCH):
            batch = order[at : at + BATCH]
            word = np.concatenate([bags.words[i] for i in batch])
            lengths = np.array([len(bags.words[i]) for i in batch])
            sizes = bags.starts[word + 1] - bags.starts[word]
            firsts = np.cumsum(sizes) - sizes
            grams = bags.grams[np.repeat(bags.starts[word] - firsts, sizes) + np.arange(sizes.sum())]

            word_vectors = np.add.reduceat(vectors[grams], firsts) / sizes[:, None]
            means = np.add.reduceat(word_vectors, np.cumsum(lengths) - lengths) / lengths[:, None]
            scores = means @ softmax + bias
            scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = scores / scores.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), labels[batch]] -= 1

            to_words = np.repeat(error @ softmax.T / lengths[:, None], lengths, axis=0) / sizes[:, None]
            step = np.stack([np.bincount(grams, np.repeat(c, sizes), minlength=BUCKETS) for c in to_words.T], axis=1)
            past_vectors += (step**2).mean(axis=1)
            vectors -= rate * step / np.sqrt(past_vectors)[:, None]
            for weights, step, past in (
                (softmax, means.T @ error, past_softmax),
                (bias, error.sum(axis=0), past_bias),
            ):
                past += step**2
                weights -= rate * 0.3 * step / np.sqrt(past)
    return np.append(vectors @ (softmax[:, 1] - softmax[:, 0]), bias[1] - bias[0]).astype(np.float32)


class TextScorer:
    """Scores texts by a trained model and keeps the scores of words between calls."""

    def __init__(self, model: bytes):
        self.weights = np.frombuffer(model, dtype=np.float32).astype(np.float64)
        self.known: dict[str, float] = {}

    def scores(self, texts: list[str | None]) -> list[float]:
        """The probability of each text."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        split = [set(text_words(t)) for t in texts]
        new = list(set().union(*split).difference(self.known))
        for at in range(0, len(new), WORDS_AT_ONCE):
            block = new[at : at + WORDS_AT_ONCE]
            slots, owner = word_grams(block)
            means = np.bincount(owner, self.weights[slots]) / np.bincount(owner)
            self.known.update(zip(block, means.tolist(), strict=True))
        # fsum: the order of a set must not show in the score
        means = [fsum(map(self.known.__getitem__, words)) / len(words) if words else 0.0 for words in split]
        return (1 / (1 + np.exp(-np.clip(self.weights[-1] + np.array(means), -50, 50)))).tolist()


@lru_cache(maxsize=2)
def text_scorer(model: bytes) -> TextScorer:
    """The scorer of one model, shared by the tasks of a Python worker."""
    return TextScorer(model)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    clean: int = SAMPLE_CLEAN,
    toxic: int = SAMPLE_TOXIC,
) -> bytes:
    """Train on a bounded sample of labelled documents: ``clean`` and ``toxic`` of them.

    The sample is the labelled ids with the smallest hashes, so it is the same
    on every run. Labels other than 0 and 1 are ignored. Without labels of
    both classes every text scores 0 or 1 by the only class there is, or 0.5.
    """
    ids = None
    for label, size in ((0, clean), (1, toxic)):
        own = labels.where(F.col(label_col) == label).select(F.col(id_col).alias("_id"), F.lit(label).alias("_label"))
        own = own.distinct().orderBy(F.xxhash64("_id"), "_id").limit(size)
        ids = own if ids is None else ids.union(own)
    rows = docs.join(F.broadcast(ids), F.col(id_col) == F.col("_id")).select("_id", F.col(text_col).alias("_text"), "_label")
    rows = sorted(rows.toLocalIterator(), key=lambda r: (repr(r._id), r._text or ""))
    classes = {r._label for r in rows}
    if len(classes) < 2:
        weights = np.zeros(BUCKETS + 1, dtype=np.float32)
        weights[-1] = 0 if not classes else 20 if classes == {1} else -20
        return weights.tobytes()
    return train([r._text for r in rows], [r._label for r in rows]).tobytes()


def score_toxicity(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``score``, the probability (0 to 1) that it is toxic.

    ``model`` comes from ``fit``. Null and empty texts get the score of a text
    without words. Repeated rows each get a row; other columns are ignored.
    """

    def make():
        scorer = text_scorer(model)
        return lambda texts: [scorer.scores(texts)]

    return map_texts(docs, "score double", make, id_col, text_col)


def drop_toxic(
    docs: DataFrame, model: bytes, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    schema = docs.schema
    at = schema.names.index(text_col)

    def keep(batches):
        scorer = text_scorer(model)
        for batch in batches:
            texts = batch.column(at).to_pylist()
            scores = [s for part in chunks(texts) for s in scorer.scores(texts[part])]
            yield batch.filter(pa.array([s < threshold for s in scores], pa.bool_()))

    return docs.mapInArrow(keep, schema)
