"""Cleaning a corpus and encoding it for training.

Each stage works on what the one before it kept: toxic documents go, one
document of each near-duplicate group stays, documents that contain benchmark
items go, secrets are blacked out, and the rest is encoded as token ids.

    from corpus_pipeline import run
    run(spark, "/path/to/tables").write.parquet("/path/to/encoded")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.llm import decontamination, encoding, secrets, simhash, toxicity
from stockroom.llm.corpus import read_documents, saved
from stockroom.llm.jobs import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learns from the labelled documents of the whole table, then filters ``docs``."""
    model = toxicity.fit(read_documents(spark, sf_dir), read_documents(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, shingle=4, max_bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read_documents(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secrets.redact_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encoding.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is written before the next reads it."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
