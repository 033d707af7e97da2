"""Helpers shared by the text operators: tables in, Arrow batches through."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockroom.session import work_dir

# Bytes that end a word: space and the ASCII control spaces.
WORD_BREAKS = r"[\x20\x09-\x0D]"

# For translate(): lower() also maps other alphabets, and a JVM's first call of
# it spends most of a minute on building their tables.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Text handled at once inside a task; a single longer text is handled alone.
CHUNK_CHARS = 4_000_000

# Lower-cases A-Z and turns every other ASCII character that is neither a
# letter nor a digit into a space; bytes of non-ASCII characters stay.
_ALNUM = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def alnum_words(text: str | None) -> list[bytes]:
    """Lower-case words of letters, digits and non-ASCII characters (UTF-8)."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_ALNUM).split()


def read_documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a re-run.
    """
    spark = df.sparkSession
    path = work_dir(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def chunks(texts: Sequence[str | None], chars: int = CHUNK_CHARS) -> Iterator[slice]:
    """Slices of a batch that hold about ``chars`` characters each."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > start and size + n > chars:
            yield slice(start, i)
            start, size = i, 0
        size += n
    if start < len(texts):
        yield slice(start, len(texts))


def map_texts(
    docs: DataFrame,
    columns: str,
    make: Callable[[], Callable[[list[str | None]], Sequence[Sequence]]],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One output row per document: its id and the columns ``make()`` computes.

    ``columns`` is a DDL list. ``make`` runs once per task and returns a
    function from texts to one sequence per column.
    """
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    computed = StructType.fromDDL(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        fields = list(to_arrow_schema(computed))
        for batch in batches:
            texts = batch.column(1)
            for part in chunks(texts.to_pylist()):
                rows = part.stop - part.start
                values = compute(texts.slice(part.start, rows).to_pylist())
                arrays = [
                    v.cast(f.type) if isinstance(v, pa.Array) else pa.array(v, type=f.type)
                    for v, f in zip(values, fields, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.start, rows), *arrays], names=[id_col, *(f.name for f in fields)]
                )

    return source.mapInArrow(run, StructType([*source.select(id_col).schema, *computed]))
