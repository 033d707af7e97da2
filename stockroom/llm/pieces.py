"""Reading a SentencePiece byte-pair vocabulary and merging single words by it.

A text is encoded with each space written as U+2581 and one more in front.
No piece has that mark behind another character, so no merge crosses the
border before a run of marks, and a text splits there into words that can be
encoded one by one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush

SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@dataclass(frozen=True)
class Vocabulary:
    ranks: dict[str, float]  # mergeable piece -> priority, lowest first
    ids: dict[str, int]
    byte_ids: tuple[int, ...]  # ids of the pieces for single bytes, by byte
    unknown_id: int


@lru_cache(maxsize=2)
def read_vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary in the bytes of a SentencePiece ``.model`` file."""
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    ranks, ids, by_byte = {}, {}, [sp.unk_id()] * 256
    for i in range(sp.vocab_size()):
        piece = sp.id_to_piece(i)
        if sp.is_byte(i):
            by_byte[int(piece[3:-1], 16)] = i
        elif not (sp.is_control(i) or sp.is_unknown(i)):
            ranks[piece], ids[piece] = -sp.get_score(i), i
    if any(SPACE in p.lstrip(SPACE) for p in ids):
        raise ValueError("pieces that join words are not supported")
    return Vocabulary(ranks, ids, tuple(by_byte), sp.unk_id())


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def words(text: str) -> list[str]:
    """The words of a text, each without its first space mark."""
    if not text:
        return []
    marked = SPACE + text.replace(" ", SPACE)
    if SPACE * 2 not in marked and not marked.endswith(SPACE):
        return marked[1:].split(SPACE)
    return [w[1:] for w in _WORD.findall(marked)]


def merge(word: str, ranks: dict[str, float]) -> tuple[list[str | None], int]:
    """Merge the adjacent pair of lowest rank (leftmost first) until none is left.

    Symbols form a linked list; a heap holds the candidate pairs, and a
    popped pair whose symbols have changed since is skipped. Returns the
    symbols (None where one was merged into its left neighbour) and the
    number of merges.
    """
    n = len(word)
    parts: list[str | None] = list(word)
    after = list(range(1, n + 1))
    before = list(range(-1, n))
    heap = [(ranks[pair], i, pair) for i in range(n - 1) if (pair := word[i : i + 2]) in ranks]
    heapify(heap)
    merges = 0
    while heap:
        _, i, pair = heappop(heap)
        left, j = parts[i], after[i]
        if left is None or j >= n or left + parts[j] != pair:
            continue
        parts[i], parts[j] = pair, None
        merges += 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            longer = pair + parts[k]
            if longer in ranks:
                heappush(heap, (ranks[longer], i, longer))
        h = before[i]
        if h >= 0:
            longer = parts[h] + pair
            if longer in ranks:
                heappush(heap, (ranks[longer], h, longer))
    return parts, merges
