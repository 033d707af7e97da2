"""Allowing or blocking web pages by host and path rules.

A rule fits a URL when the URL's host is the rule's host or below it and its
path starts with the rule's path. Each URL is expanded into the expressions a
rule could have for it, which are joined with the rules on a short prefix of
their digests; the full digest then confirms the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.corpus import LOWER, UPPER

PREFIX_DIGITS = 8  # hexadecimal digits of the digest in the join key


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Behind the host, up to ``?``, ``#`` or end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*+([^?#]*+)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """The rule and verdict for each page's URL.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). The
    longest fitting rule wins; between equally long ones a block, then the
    first in the alphabet. Columns: the page's id, ``host``, ``path``,
    ``rule`` (host and path of the winner, null without one) and ``verdict``
    (``default`` without one). A null URL, or one without ``://``, has an
    empty host and path. Repeated pages each get a row; other columns are
    ignored. Rules with a null part are ignored.
    """
    rules = rules.select("host", "path", "verdict").dropna().distinct()
    # The forms that rules have: labels in the host and length of the path.
    # There are few, however many rules there are.
    forms = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct()
    forms = [(r.labels, r.length) for r in forms.collect()]

    parsed = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    expressions = [
        F.struct(F.substring_index("host", ".", -labels).alias("host"), F.substring("path", 1, length).alias("path"))
        for labels, length in forms
    ]
    nothing = F.array().cast("array<struct<host:string,path:string>>")
    expanded = (
        parsed.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(F.array_distinct(F.array(*expressions)) if forms else nothing).alias("part"))
        .select("host", "path", _digest(F.col("part.host"), F.col("part.path")).alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    )
    keyed = rules.select(
        F.concat("host", "path").alias("rule"), "verdict", _digest(F.col("host"), F.col("path")).alias("rule_digest")
    ).withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))
    rank = F.struct(-F.length("rule"), F.col("verdict") != "block", "rule", "verdict")
    winners = (
        expanded.join(keyed, "prefix")
        .where("digest = rule_digest")
        .groupBy("host", "path")
        .agg(F.min_by(F.struct("rule", "verdict"), rank).alias("best"))
    )
    return parsed.join(winners, ["host", "path"], "left").select(
        id_col,
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
