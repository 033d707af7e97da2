"""Rejecting documents whose statistics lie far from those of their kind.

Documents are compared with others of the same language and source. A few
transformed statistics form a vector; its centre and covariance are estimated
from the most concentrated three quarters of each group (minimum covariance
determinant), so outliers cannot hide by shifting them. Documents far out by
Mahalanobis distance are rejected. A group of few documents is too small to
estimate from, so its documents are compared with all of their language, or
with all documents where the language has few as well.

The estimate starts from medians and quartiles and repeats concentration
steps: keep the closest three quarters, estimate again from those. A step never
enlarges the covariance determinant.

Statistics are rounded to hundredths and summed as whole numbers, and quantiles
come from exact counts, so the same documents always get the same verdict.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.corpus import WORD_BREAKS, saved

GROUP = ("lang", "source")
# Documents that are estimated together: width 0 is one language and source,
# 1 a language, 2 everything. The columns that a pool spans are null.
POOL = ("_width", *GROUP)
WIDEST = len(GROUP)
SYMBOLS = "#*$%&|<>"

KEPT_SHARE = 0.75  # of a group, that a concentration step keeps
STEPS = 3
PRIOR_SIZE = 50  # documents that the wider pool counts for in a blend

# Parts of one in which the vector is kept as whole numbers.
SCALE = 100

# The vector, with the smallest standard deviation to assume for each part:
# many groups hold no symbols or repeats at all, and their first must not count
# as infinitely far.
FEATURES = {
    "ln(n_words)": 0.5,
    "word_chars / n_words": 0.5,
    "ln(1 + 100 * n_symbols / word_chars)": 0.5,
    "sqrt(n_repeat_words / n_words)": 0.15,
}
# Median of the chi-squared distribution with 4 degrees of freedom, and the
# squared distance beyond which one document in two thousand would lie.
CHI2_MEDIAN = 3.357
CUTOFF = 20.0

_N = len(FEATURES)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of each text: words, characters in words, symbols, repeated lines and words.

    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` the words in any three-word window that stands twice or
    more in the text. A null text has no words.
    """
    text = docs.select(id_col, *GROUP, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    split = text.select(
        id_col,
        *GROUP,
        F.array_remove(F.split("_text", f"{WORD_BREAKS}+"), "").alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    windows = split.select(
        id_col,
        *GROUP,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            "if(size(_words) < 3, array(), transform(slice(_words, 3, size(_words)), "
            "(w, i) -> xxhash64(get(_words, i), get(_words, i + 1), w)))"
        ).alias("_windows"),
    )
    # Equal windows stand side by side once sorted; each covers three places.
    repeated = F.expr(
        """
        transform(
          array(sort_array(transform(_windows, (h, i) -> struct(h as h, i as i)))),
          s -> size(array_distinct(flatten(transform(
            filter(s, (x, k) -> coalesce(get(s, k - 1).h = x.h, false) or coalesce(get(s, k + 1).h = x.h, false)),
            x -> array(x.i, x.i + 1, x.i + 2)))))
        )[0]
        """
    )
    none = F.size(F.array_distinct("_windows")) == F.size("_windows")
    return windows.withColumn("n_repeat_words", F.when(none, 0).otherwise(repeated).cast("long")).drop("_windows")


def _distance(n: int = _N) -> Column:
    """Squared Mahalanobis distance from ``m0..`` with the Cholesky factor ``l00..``."""
    solved: list[Column] = []
    total = F.lit(0.0)
    for i in range(n):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * solved[j]
        solved.append(rest / F.col(f"l{i}{i}"))
        total = total + solved[i] * solved[i]
    return total


def _factor(moments: DataFrame) -> DataFrame:
    """Add the Cholesky factor of the covariances ``c00..``, kept away from zero."""
    floors = [(SCALE * f) ** 2 for f in FEATURES.values()]
    for i in range(_N):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") + (floors[i] if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            moments = moments.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return moments.drop(*[f"c{i}{j}" for i in range(_N) for j in range(i + 1)])


def _join_on(keys: tuple[str, ...], rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join per-group values to rows; null is a language or source of its own."""
    groups = groups.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return rows.join(groups, reduce(and_, same), "left").drop(*[f"_of_{k}" for k in keys])


def _in_pools(rows: DataFrame) -> DataFrame:
    """Each row once for every pool that it belongs to."""
    rows = rows.withColumn("_width", F.explode(F.array(*[F.lit(w) for w in range(WIDEST + 1)])))
    spanned = {g: F.when(F.col("_width") < WIDEST - i, F.col(g)) for i, g in enumerate(GROUP)}
    return rows.withColumns(spanned)


def _start(vectors: DataFrame) -> DataFrame:
    """Medians as the centre, quartiles as the spread."""
    quartiles = [F.percentile(f"x{i}", [0.25, 0.5, 0.75]).alias(f"q{i}") for i in range(_N)]
    columns = []
    for i in range(_N):
        columns.append(F.col(f"q{i}")[1].alias(f"m{i}"))
        for j in range(i + 1):
            spread = (F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349  # of a normal distribution
            columns.append((spread * spread if i == j else F.lit(0.0)).alias(f"c{i}{j}"))
    return vectors.groupBy(*POOL).agg(*quartiles).select(*POOL, *columns)


def _moments(vectors: DataFrame) -> DataFrame:
    """Means and covariances of each pool, from sums of whole numbers.

    Such sums are the same in whatever order the rows arrive.
    """
    pairs = [(i, j) for i in range(_N) for j in range(i + 1)]
    sums = vectors.groupBy(*POOL).agg(
        F.count("*").alias("n"),
        *[F.sum(f"x{i}").alias(f"s{i}") for i in range(_N)],
        *[F.sum((F.col(f"x{i}") * F.col(f"x{j}")).cast("decimal(20, 0)")).alias(f"s{i}{j}") for i, j in pairs],
    )
    mean = [F.col(f"s{i}") / F.col("n") for i in range(_N)]
    covariance = [(F.col(f"s{i}{j}").cast("double") / F.col("n") - mean[i] * mean[j]).alias(f"c{i}{j}") for i, j in pairs]
    return sums.select(*POOL, *[m.alias(f"m{i}") for i, m in enumerate(mean)], *covariance)


def _rounded_distance() -> Column:
    """The squared distance on a logarithmic scale of whole numbers, with few different values."""
    return F.round(100 * F.log1p(_distance())).cast("long")


def _estimate_pools(vectors: DataFrame) -> DataFrame:
    """Centre, covariance, median distance and size of each pool of vectors ``x0..``."""
    estimate = saved(_start(vectors))
    for _ in range(STEPS):
        near = _join_on(POOL, vectors, _factor(estimate)).withColumn("_far", _rounded_distance())
        limits = near.groupBy(*POOL).agg(F.percentile("_far", KEPT_SHARE).alias("_limit"))
        kept = _join_on(POOL, near.select(*POOL, "_far", *[f"x{i}" for i in range(_N)]), limits).where("_far <= _limit")
        estimate = saved(_moments(kept))
    # The kept part is narrower than the whole; the median distance sets it right.
    far = _join_on(POOL, vectors, _factor(estimate)).withColumn("_far", _rounded_distance())
    scale = far.groupBy(*POOL).agg(F.expm1(F.percentile("_far", 0.5) / 100).alias("_median"), F.count("*").alias("_size"))
    return _join_on(POOL, estimate, scale)


def _blended(name: str) -> Column:
    """The value of the widest pool, moved towards each narrower one by its size."""
    value = F.col(f"_pool{WIDEST}.{name}")
    for width in reversed(range(WIDEST)):
        size = F.col(f"_pool{width}._size")
        value = (size * F.col(f"_pool{width}.{name}") + PRIOR_SIZE * value) / (size + PRIOR_SIZE)
    return value


def estimate(vectors: DataFrame) -> DataFrame:
    """For each language and source: centre, Cholesky factor and median distance.

    A group's own values count by its size against PRIOR_SIZE documents of its
    language, whose values count in the same way against those of all documents.
    """
    pairs = [(i, j) for i in range(_N) for j in range(i + 1)]
    pools = _estimate_pools(_in_pools(vectors))
    # Second moments blend where covariances do not: centres differ as well.
    second = {f"c{i}{j}": F.col(f"c{i}{j}") + F.col(f"m{i}") * F.col(f"m{j}") for i, j in pairs}
    pools = saved(pools.withColumns(second))
    values = [c for c in pools.columns if c not in POOL]
    groups = pools.where("_width = 0").select(*GROUP, *[F.col(g).alias(f"_own_{g}") for g in GROUP])
    each = [F.max(F.when(F.col("_width") == w, F.struct(*values))).alias(f"_pool{w}") for w in range(WIDEST + 1)]
    own = _join_on(POOL, _in_pools(groups), pools).groupBy(*[f"_own_{g}" for g in GROUP]).agg(*each)
    blended = own.select(*[F.col(f"_own_{g}").alias(g) for g in GROUP], *[_blended(v).alias(v) for v in values if v != "_size"])
    centred = {f"c{i}{j}": F.col(f"c{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}") for i, j in pairs}
    return _factor(blended.withColumns(centred))


def judge_quality(docs: DataFrame, cutoff: float = CUTOFF, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The statistics of each document and whether to keep it.

    Columns: the id, the counts of ``text_statistics``, ``base_failed`` (fewer
    than 50 words, or over half of them in repeated windows), ``distance``
    (squared, null for those) and ``kept``. Documents that fail the base rule
    take no part in the estimates.
    Documents without a language or source form groups of their own. Repeated
    rows each get a row.
    """
    # One evaluation per document: the counts are read several times below.
    counted = saved(text_statistics(docs, id_col, text_col))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    rows = counted.withColumn("base_failed", failed)
    names = {f"x{i}": F.when(~F.col("base_failed"), F.round(SCALE * F.expr(e)).cast("long")) for i, e in enumerate(FEATURES)}
    rows = rows.withColumns(names)
    groups = saved(estimate(rows.where("not base_failed").select(*GROUP, *names)))
    judged = F.when(~F.col("base_failed"), _distance() / F.greatest(F.lit(1.0), F.col("_median") / CHI2_MEDIAN))
    return (
        _join_on(GROUP, rows, groups)
        .withColumn("distance", judged)
        .withColumn("kept", F.coalesce(F.col("distance") <= cutoff, F.lit(False)))
        .select(
            id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept"
        )
    )
