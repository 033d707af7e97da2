"""Matched tokens of two vocabularies against a comparison of all token pairs."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import accumulate

import sentencepiece
import tokenizers

from stockroom.llm.alignment import LONG_TEXT, align_texts, inner_tokens, weigh_links
from stockroom.llm.jobs import align_document_tokens
from stockroom.llm.corpus import read_documents
from tests.llm.tables import by_id, documents, odd_texts, tokenizer

FILES = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
PARTS = ["the", " tion", "hello", "g", "e", " ", "  ", "\n", "12", "é", "😀", "梦", "<s>", "<|endoftext|>", "\x00", "don't", "▁"]


class Plain:
    """Both libraries, and every step written out for one text."""

    def __init__(self):
        self.a = tokenizers.Tokenizer.from_file(FILES[0])
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])

    def spans(self, text: str | None):
        """Id, start and end byte of each token on both sides."""
        whole = " " + (text or "")
        found = self.a.encode(whole, add_special_tokens=False)
        # The library gives characters; a token that splits one is measured by its letters.
        sizes_a = [len(self.a.id_to_token(i)) for i in found.ids]
        ids_b = self.b.encode(text or "")
        pieces = [self.b.id_to_piece(i) for i in ids_b]
        spelled = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces)]
        if not text or b"".join(spelled) != whole.encode():
            return [], []
        ends_a, ends_b = list(accumulate(sizes_a)), list(accumulate(map(len, spelled)))
        return list(zip(found.ids, [0, *ends_a], ends_a)), list(zip(ids_b, [0, *ends_b], ends_b))

    def align(self, text: str | None):
        a, b = self.spans(text)
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [
            "|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b))
            for low, high in zip([0, *cuts], cuts)
        ]
        links, first = Counter(), 0
        for i, start, end in a:
            while first < len(b) and b[first][2] <= start:
                first += 1
            for j, low, high in b[first:]:
                if low >= end:
                    break
                links[i, j] += high > start
        return len(a), len(b), groups, links


def expected_rows(texts: list[str | None]) -> list[tuple]:
    plain = Plain()
    aligned = [plain.align(t) for t in texts]
    holding = Counter(pair for *_, links in aligned for pair in links)
    best: dict[int, int] = {}
    for (a, _), n in holding.items():
        best[a] = max(best.get(a, 0), n)
    return [
        (
            n_a, n_b, len(groups), links.total(),
            sum(n for pair, n in links.items() if holding[pair] == best[pair[0]]),
            sum(n * holding[pair] for pair, n in links.items()),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if n_a else "",
        )
        for n_a, n_b, groups, links in aligned
    ]


def test_rows_equal_a_plain_comparison(spark, small_dir):
    rows = read_documents(spark, small_dir).select("doc_id", "text").collect()
    expected = dict(zip([r.doc_id for r in rows], expected_rows([r.text for r in rows])))
    found = by_id(align_document_tokens(spark, small_dir))
    assert {i: tuple(r)[1:] for i, r in found.items()} == expected


def test_odd_texts_and_counts_in_parts(spark):
    texts = odd_texts(PARTS, 600)
    expected = [row[:6] for row in expected_rows(texts)]
    aligned = align_texts(documents(spark, texts), *FILES)
    for pairs_at_once in (1 << 20, 100):
        found = by_id(weigh_links(aligned, FILES[1], pairs_at_once).drop("groups"))
        assert [tuple(found[i])[1:] for i in range(len(texts))] == expected


def test_very_long_runs_of_spaces(spark):
    text = " " * 1_200_000 + "end"  # more than one of the libraries can split
    assert len(text) > LONG_TEXT
    (row,) = align_texts(documents(spark, [text]), *FILES).select("n_a", "n_b", "n_groups").collect()
    assert min(row) > 0


def test_inner_tokens():
    assert inner_tokens([1, 2, 3, 5, 6, 9], [1, 2, 4, 5, 6, 7, 8, 9]) == ([2], [2, 5, 6])
    assert inner_tokens(list(range(1, 100)), list(range(1, 100))) == ([], [])
    assert inner_tokens([], []) == ([], [])


def test_repeated_rows_and_an_empty_table(spark):
    docs = documents(spark, ["one two", "three"])
    twice = docs.union(docs.where("doc_id = 0"))
    found = weigh_links(align_texts(twice, *FILES), FILES[1])
    assert sorted((r.doc_id, r.count_sum) for r in found.collect()) == [(0, 4), (0, 4), (1, 1)]
    assert weigh_links(align_texts(docs.limit(0), *FILES), FILES[1]).count() == 0
