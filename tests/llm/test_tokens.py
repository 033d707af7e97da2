"""Token counts and ids against the SentencePiece library, and exact round trips."""

from __future__ import annotations

import sentencepiece
from pyspark.sql import functions as F

from stockroom.llm import encoding
from stockroom.llm.corpus import read_documents
from stockroom.llm.encoding import decode_texts, encode_texts
from stockroom.llm.jobs import encode_documents
from stockroom.llm.token_counts import count_tokens
from tests.llm.tables import by_id, documents, odd_texts, tokenizer

MODEL = "piece_bpe_32k.model"
PARTS = ["the", "in", "g", "e", " ", " ", "  ", "\n", "\r", "\t", ";", "é", "😀", "梦", "<s>", "</s>", "<0x0A>", "\x00"]


def test_counts_equal_the_library(spark):
    texts = odd_texts([*PARTS, "▁"], 2000)
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer(MODEL))
    found = by_id(count_tokens(documents(spark, texts), tokenizer(MODEL), limit=5))
    for i, text in enumerate(texts):
        n = len(library.encode(text or ""))
        assert tuple(found[i]) == (i, len((text or "").encode()), n, n > 5)


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    texts = odd_texts(PARTS, 2000)
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer(MODEL))
    encoded = encode_texts(documents(spark, texts), tokenizer(MODEL))
    found, decoded = by_id(encoded), by_id(decode_texts(encoded, tokenizer(MODEL)))
    for i, text in enumerate(texts):
        assert found[i].token_ids == library.encode(text or "")
        assert found[i].n_tokens == len(found[i].token_ids)
        assert decoded[i].text == (text or "")


def test_encoded_documents_carry_their_decoded_text(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in read_documents(spark, small_dir).collect()}
    found = by_id(encode_documents(spark, small_dir))
    assert {i: r.text for i, r in found.items()} == texts
    assert all(r.n_tokens == len(r.token_ids) for r in found.values())


def test_worker_forgets_words_without_changing_ids(monkeypatch):
    texts = odd_texts(PARTS, 300)
    with open(tokenizer(MODEL), "rb") as file:
        model = file.read()
    ids, bounds = encoding.TextEncoder(model).encode(texts)
    monkeypatch.setattr(encoding, "REMEMBERED_BYTES", 3_000)
    encoder = encoding.TextEncoder(model)
    for i, text in enumerate(texts):
        assert encoder.encode([text])[0].tolist() == ids[bounds[i] : bounds[i + 1]].tolist()
        assert encoder.size <= 3_000 or len(encoder.known) <= len(set((text or "").split(" "))) + 1


def test_decoding_replaces_a_text_column(spark):
    encoded = encode_texts(documents(spark, ["one two", None]), tokenizer(MODEL), decode=True)
    assert [r.text for r in encoded.orderBy("doc_id").collect()] == ["one two", ""]
    decoded = decode_texts(encoded.withColumn("text", F.lit("old")), tokenizer(MODEL))
    assert decoded.columns.count("text") == 1
    assert [r.text for r in decoded.orderBy("doc_id").collect()] == ["one two", ""]


def test_empty_table(spark):
    none = documents(spark, ["a"]).limit(0)
    assert count_tokens(none, tokenizer(MODEL)).count() == 0
    assert encode_texts(none, tokenizer(MODEL)).count() == 0
