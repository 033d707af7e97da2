"""The text operators applied to whole tables, with production settings.

Every function takes ``(spark, tables_dir)``, reads ``<table>.parquet`` from
there and returns the full result. Tokenizer files come from the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import (
    alignment,
    decontamination,
    encoding,
    licences,
    personal_data,
    quality,
    ranking,
    repeats,
    secrets,
    simhash,
    token_counts,
    toxicity,
    url_rules,
)
from stockroom.llm.corpus import read_documents

# Host, path and verdict of the standing crawl rules.
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

# Labels of documents in this part of five are held out from training.
HELD_OUT_PARTS = 5


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(spans: Column, line) -> Column:
    return F.array_join(F.transform(spans, line), ",")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether it is longer than 4,096 of them."""
    return token_counts.count_tokens(read_documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"), 4096)


def find_contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it."""
    found = decontamination.find_benchmark_items(
        read_documents(spark, tables_dir), read_documents(spark, tables_dir, "benchmark")
    )
    return found.select("doc_id", "item_id", "coverage", "tiles")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return encoding.encode_texts(read_documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"), decode=True)


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether it is kept."""
    return quality.judge_quality(read_documents(spark, tables_dir))


def scan_document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and labels of each document.

    ``score`` is the largest share of a licence template found in the text.
    """
    found = licences.scan_licences(read_documents(spark, tables_dir))
    starts, base = F.col("places.start"), F.array_sort(F.array_distinct("places.label"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("places.label", "spans.label")), ",").alias("labels"),
        F.coalesce(F.array_max("spans.share"), F.lit(0.0)).alias("score"),
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(read_documents(spark, tables_dir), shingle=4, max_bits=4)
    digits = F.translate(F.lpad(F.hex("fingerprint"), 16, "0"), "ABCDEF", "abcdef")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in each document."""
    found = personal_data.find_personal_data(read_documents(spark, tables_dir))
    kinds = personal_data.KINDS
    named = F.array(*[F.lit(k) for k in kinds])

    def line(span: Column) -> Column:
        return F.concat_ws(":", named[span["rank"]], span["start"], span["end"])

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == kinds.index(kind))).cast("long").alias(f"n_{kind}")

    by_form = F.filter("spans", lambda s: s["rank"] < kinds.index("context"))
    return found.select(
        "doc_id",
        *[count(kind) for kind in kinds[:-1]],
        F.sha2(_listed(by_form, line), 256).alias("base_sha256"),
        _listed(F.col("spans"), line).alias("spans"),
    )


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; labels of the held-out part are never learned from."""
    docs, labels = read_documents(spark, tables_dir), read_documents(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_PARTS == 0
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl rule and verdict for each page."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_documents(spark, tables_dir, "pages"), rules)


def scan_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    found = secrets.scan_secrets(read_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.tiktoken"))

    def line(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_form = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(_listed(by_form, line), 256).alias("base_sha256"),
        _listed(F.col("secrets"), line).alias("spans"),
    )


def drop_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is repeated elsewhere, and a digest of what is left."""
    docs = read_documents(spark, tables_dir)
    found = repeats.drop_repeats(docs, length=200)
    sizes = F.transform("removed", lambda span: (span["end"] - span["start"]).cast("long"))
    n_removed = F.aggregate(sizes, F.lit(0).cast("long"), lambda total, size: total + size)
    return found.select(
        "doc_id",
        (F.octet_length("kept") + n_removed).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def align_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary match in each document."""
    model = tokenizer_file("piece_bpe_32k.model")
    aligned = alignment.align_texts(read_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), model)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    weighed = alignment.weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"), model)
    return weighed.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def rank_documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents closest in words to each benchmark item."""
    return ranking.rank_documents(read_documents(spark, tables_dir), read_documents(spark, tables_dir, "benchmark"), k=20)
