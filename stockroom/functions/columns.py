"""Scalar column helpers for text fields that arrive dirty.

All of them compile to JVM expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"^\s+|\s+$"
_INTEGER = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (blanks, tabs, CR, LF)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def whole_number(c: Column | str) -> Column:
    """Text read as a whole number after trimming; null for anything else.

    ``10.5``, ``7.0``, ``1O``, ``ten`` and empty text are not whole numbers;
    a value that does not fit in 64 bits is null as well.
    """
    t = trim_ws(c)
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def is_blank(c: Column | str) -> Column:
    """True when the text is null or only white space."""
    c = _col(c)
    return c.isNull() | (trim_ws(c) == "")


def blank_to_null(c: Column | str) -> Column:
    """Empty text counts as null, as in the warehouse tables."""
    c = _col(c)
    return F.when(c != "", c)


def storage_type(flag: Column | str) -> Column:
    """REFRIGERATED for a flag that is exactly Y, DRY for anything else."""
    return F.when(_col(flag) == "Y", F.lit("REFRIGERATED")).otherwise(F.lit("DRY"))


def pipe_join_sorted(ids: Column | str, empty: str | None = "NONE") -> Column:
    """Distinct ids in ascending order joined by a vertical bar, or ``empty``."""
    arr = F.array_sort(F.array_distinct(_col(ids)))
    joined = F.array_join(arr, "|")
    if empty is None:
        return joined
    return F.when(F.size(arr) > 0, joined).otherwise(F.lit(empty))


def ascii_lower(col: Column | str) -> Column:
    """Lower-case A-Z only.

    ``lower`` and ``upper`` build tables for all alphabets on a JVM's first
    call, which takes most of a minute; codes and statuses do not need them.
    """
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ascii_upper(col: Column | str) -> Column:
    """Upper-case a-z only; see ``ascii_lower``."""
    return F.translate(col, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Days from one zone-free time to another, rounded down.

    The times are subtracted as they are, so a change of daylight saving in the
    session's time zone does not count.
    """
    start, end = _col(start), _col(end)
    days = F.extract(F.lit("DAY"), end - start)
    return (days - F.when(start + F.make_dt_interval(days=days) > end, 1).otherwise(0)).cast("long")
