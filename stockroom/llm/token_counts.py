"""Counting the tokens a text costs, without producing token ids."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame

from stockroom.llm.corpus import map_texts
from stockroom.llm.pieces import SPACE, merge, read_model, read_vocabulary, words

# Counts remembered per Python worker (about 250 MB when full), and the longest
# word worth remembering.
REMEMBERED_WORDS = 1_000_000
REMEMBERED_CHARS = 48


@lru_cache(maxsize=2)
def word_counter(model: bytes):
    """A function from a word (without its space mark) to its token count."""
    vocabulary = read_vocabulary(model)
    ranks = vocabulary.ranks
    characters = {p for p in ranks if len(p) == 1}

    def count(word: str) -> int:
        parts, merges = merge(SPACE + word, ranks)
        tokens = len(parts) - merges
        if not characters.issuperset(word):
            # A character outside the vocabulary is written as its UTF-8 bytes.
            for c in set(word) - characters:
                tokens += (len(c.encode("utf-8", "surrogatepass")) - 1) * parts.count(c)
        return tokens

    remembered = lru_cache(maxsize=REMEMBERED_WORDS)(count)
    return lambda word: remembered(word) if len(word) <= REMEMBERED_CHARS else count(word)


def count_tokens(
    docs: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of each text, and whether it exceeds ``limit`` tokens.

    Tokens are those of the byte-pair SentencePiece model at ``model_path``,
    without begin or end marks: the symbols a text starts with, minus the
    merges made. Columns: the id, ``n_bytes``, ``n_tokens``, ``over_limit``.
    A null text counts as empty (0 tokens). Repeated rows each get a row;
    other columns of ``docs`` are ignored. The model file is read on the
    driver and sent along with the tasks.
    """
    model = read_model(model_path)

    def make():
        count = word_counter(model)

        def measure(texts):
            sizes = [len((t or "").encode("utf-8", "surrogatepass")) for t in texts]
            tokens = [sum(map(count, words(t or ""))) for t in texts]
            return sizes, tokens, [n > limit for n in tokens]

        return measure

    return map_texts(docs, "n_bytes long, n_tokens long, over_limit boolean", make, id_col, text_col)
