"""Finding personal data: known forms, and identifiers that stand where those do.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
They then serve as seeds. The words in front of them are patterns ("reach me
at"), and whatever identifier-like token stands behind a pattern is its
instance. Patterns and instances form a graph that is scored in rounds: a
pattern is as good as the share of its instances that is trusted, an instance
as good as its best pattern. Instances of the good patterns are reported too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.corpus import LOWER, UPPER, saved

# Kinds in the order in which spans with the same start are listed. The
# expressions never step back into what they have read, so long runs of digits
# or letters take linear time. A run that is too short at its start is also
# too short further on.
KINDS = ("email", "ip", "card", "phone", "context")
_ADDRESS = "A-Za-z0-9._%+-"
_FORMS = {
    "email": rf"(?:\G|(?<![{_ADDRESS}]))[{_ADDRESS}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for its form to be looked for at all.
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

# Letters, digits and inner marks, with a digit or an at sign among them.
_TOKEN = r"(?<![A-Za-z0-9@._/-])(?=[A-Za-z._/-]*+[0-9@])[A-Za-z0-9@._/-]{5,}+(?<![._/-])"

CONTEXT_CHARS = 80  # looked at for the two words of a pattern

ROUNDS = 3
MIN_SEEDS = 5  # different trusted instances that a pattern needs
MIN_SCORE = 0.8


def _matches(text: Column, form: str, needs: str = "") -> Column:
    """Start, end and value of every match, in code points.

    Spark gives matches and the text between them, but no positions; those
    follow from adding up the lengths.
    """
    found = F.regexp_extract_all(text, F.lit(f"({form})"), F.lit(1))
    between = F.split(text, form, -1)

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    kind = "array<struct<start:int,end:int,value:string>>"
    none = F.array().cast(kind)
    pairs = F.filter(F.arrays_zip(between.alias("gap"), found.alias("value")), lambda p: p["value"].isNotNull())
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    present = text.rlike(form)
    return F.when(F.contains(text, F.lit(needs)) & present if needs else present, spans).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _check(kind: str):
    """The test that a match of this kind has to pass."""

    def ip(span: Column) -> Column:
        parts = F.transform(F.split(span["value"], r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255"))

    def card(span: Column) -> Column:
        digits = _digits(span["value"])
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)

    def phone(span: Column) -> Column:
        return F.length(_digits(span["value"])).between(9, 15)

    return {"ip": ip, "card": card, "phone": phone}.get(kind, lambda span: F.lit(True))


def _known_spans(text: Column) -> Column:
    """All spans found by form: start, rank of the kind, end, value."""
    found = []
    for rank, kind in enumerate(_FORMS):
        found.append(_ranked(F.filter(_matches(text, _FORMS[kind], _NEEDS[kind]), _check(kind)), rank))
    return F.sort_array(F.concat(*found))


def _ranked(spans: Column, rank: int) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), s["value"].alias("value")
        ),
    )


def _pattern(text: Column, start: Column) -> Column:
    """The two words in front of a position, A-Z lower-cased; empty if there are fewer."""
    before = F.substring(text, F.greatest(start - CONTEXT_CHARS + 1, F.lit(1)), F.least(start, F.lit(CONTEXT_CHARS)))
    return F.translate(F.regexp_extract(before, r"(?:^|\s)(\S+\s+\S+)\s*$", 1), UPPER, LOWER)


def _trusted_patterns(links: DataFrame) -> DataFrame:
    """Patterns whose instances are trusted, from links ``pattern, value, seed``."""
    links = saved(links.groupBy("pattern", "value").agg(F.max("seed").alias("seed")))
    trust = F.when(F.col("seed"), 1.0).otherwise(0.0)
    values = None
    for _ in range(ROUNDS):
        scored = links if values is None else links.join(values, "value", "left")
        if values is not None:
            trust = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
        patterns = (
            scored.groupBy("pattern")
            .agg(F.avg(trust).alias("score"), F.sum(F.when(trust >= MIN_SCORE, 1).otherwise(0)).alias("trusted"))
            .where((F.col("trusted") >= MIN_SEEDS) & (F.col("score") >= MIN_SCORE))
        )
        patterns = saved(patterns.select("pattern", "score"))
        values = links.join(patterns, "pattern").groupBy("value").agg(F.max("score").alias("best"))
    return patterns


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data in each document.

    ``spans`` is an array of start, rank, end and value, ordered by start and
    then kind; ``KINDS[rank]`` names the kind and positions count code points,
    end exclusive. Spans of the kind ``context`` come from learned patterns
    and never overlap others. Null and empty texts have none. Repeated rows
    each get a row; other columns are ignored.
    """
    text = F.col("_text")
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    rows = rows.withColumn("_known", _known_spans(text)).withColumn("_tokens", _matches(text, _TOKEN))
    apart = F.filter(
        "_tokens",
        lambda t: ~F.exists("_known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])),
    )

    def in_context(span: Column) -> Column:
        return F.struct(_pattern(text, span["start"]).alias("pattern"), span.alias("span"))

    rows = saved(
        rows.withColumn("_tokens", apart).select(
            id_col,
            F.xxhash64(id_col, "_text").alias("_key"),  # rows alike in both are copies
            F.col("_known").alias("spans"),
            F.transform("_known", in_context).alias("_seeds"),
            F.transform(_ranked(F.col("_tokens"), len(_FORMS)), in_context).alias("_tokens"),
        )
    )
    seeds = rows.select(F.explode("_seeds").alias("at"), F.lit(True).alias("seed"))
    tokens = rows.select(F.explode("_tokens").alias("at"), F.lit(False).alias("seed"))
    links = seeds.union(tokens).select("at.pattern", F.col("at.span.value").alias("value"), "seed").where("pattern <> ''")
    found = (
        rows.select("_key", F.explode("_tokens").alias("at"))
        .select("_key", "at.pattern", "at.span")
        .join(_trusted_patterns(links), "pattern")
        .groupBy("_key")
        .agg(F.collect_set("span").alias("_more"))
    )
    return rows.join(found, "_key", "left").select(
        id_col,
        F.when(F.col("_more").isNull(), F.col("spans")).otherwise(F.sort_array(F.concat("spans", "_more"))).alias("spans"),
    )
