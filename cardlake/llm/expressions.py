"""Column expressions shared by several operators. All except `apply_text_udf` run in the JVM."""

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Word separator characters: U+0020 and U+0009 to U+000D.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Approximate size in bytes of the chunks in which Python processes the texts of an Arrow batch.
BATCH_BYTES = 1 << 19


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 bytes replaced by U+FFFD, so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def document_key() -> Column:
    """Return the non-null join key of a document, which distinguishes rows with the same id but different text."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    slow_path = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        slow_path
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def runs(positions: Column) -> Column:
    """Run-length encode a set of integers as an ascending array of ``(start, length)``."""

    def encode(ordered: Column) -> Column:
        starts = F.filter(
            ordered, lambda pos, index: ~F.get(ordered, index - 1).eqNullSafe(pos - 1)
        )
        ends = F.filter(
            ordered, lambda pos, index: ~F.get(ordered, index + 1).eqNullSafe(pos + 1)
        )
        return F.zip_with(
            starts, ends, lambda start, end: _run_struct(start, end - start + 1)
        )

    return bind_once(F.sort_array(positions), encode)


def expand_runs(encoded: Column) -> Column:
    """Decode an array of ``(start, length)`` runs into integers. This is the inverse of `runs`."""
    return F.flatten(
        F.transform(
            encoded,
            lambda run: F.sequence(run["start"], run["start"] + run["length"] - 1),
        )
    )


def apply_text_udf(
    fn_factory: Callable[[], Callable[[list[str]], list]], result_type: str
) -> Column:
    """Apply a Python function to each row's full `valid_utf8_text` through an Arrow UDF.

    ``fn_factory`` is called once per task and returns the function that maps a list of texts to their results.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = fn_factory()
        for batch in batches:
            chunks = [
                pa.array(batch_fn(texts), arrow_type) for texts in batch_texts(batch)
            ]
            yield pa.concat_arrays(chunks) if chunks else pa.array([], arrow_type)

    return F.arrow_udf(evaluate, spark_type)(valid_utf8_text())


def batch_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[str]]:
    """Yield ``texts`` in order, in lists small enough for their arrays to fit in the CPU cache."""
    batch, size = [], 0
    for value in texts:
        batch.append(value.as_py())
        size += len(batch[-1]) + 256
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _run_struct(start: Column, length: Column) -> Column:
    return F.struct(start.alias("start"), length.alias("length"))
