"""Small test corpora. All texts are synthetic: random words from a generated vocabulary."""

import base64
import random
import re
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import arrow_to_df

SCHEMAS = {
    "documents": pa.schema(
        dict(
            doc_id=pa.int64(),
            text=pa.string(),
            lang=pa.string(),
            source=pa.string(),
            n_chars=pa.int64(),
        )
    ),
    "pages": pa.schema(dict(page_id=pa.int64(), url=pa.string(), html=pa.string())),
    "benchmark": pa.schema(dict(item_id=pa.int64(), text=pa.string())),
    "labels": pa.schema(dict(doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32())),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = [
    "row",
    "document",
    "score",
    "spans",
    "shard",
    "slot",
    "keep",
    "n_words",
    "kept",
    "size",
    "_block",
    "a.b",
]
CONFLICTING_COLUMNS += [
    "leaf",
    "digest",
    "index",
    "group",
    "proof",
    "phrase",
    "count",
    "epoch",
    "rule",
    "verdict",
    "tag",
    "target",
]


def generate_text(
    seed: int, n_words: int, consonants: str = "bdfgklmnprstvw", vowels: str = "aeiou"
) -> str:
    syllables = ["".join(pair) for pair in product(consonants, vowels)]
    vocab_rng = random.Random(consonants)
    vocabulary = [
        "".join(vocab_rng.choices(syllables, k=vocab_rng.randint(1, 3)))
        for _ in range(3000)
    ]
    weights = [1 / (rank + 5) for rank in range(len(vocabulary))]
    return " ".join(random.Random(seed).choices(vocabulary, weights, k=n_words))


def make_corpus_with_rare_long_texts(spark) -> tuple[list[tuple], list[int]]:
    """Return 21,000 random documents and the ids of the five long ones, which hash-based sampling would pick last."""
    long_ids = [
        row.id for row in spark.range(21_000).orderBy(F.desc(F.xxhash64("id"))).head(5)
    ]
    payloads = (
        base64.b64encode(random.Random(n).randbytes(49_152 if n in long_ids else 360))
        for n in range(21_000)
    )
    return [
        (n, " ".join(re.findall(".{8}", payload.decode())))
        for n, payload in enumerate(payloads)
    ], sorted(long_ids)


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def documents(spark, rows: list[tuple], clashing: bool = False):
    return _make_dataframe(spark, table("documents", rows), clashing)


def pages(spark, rows: list[tuple], clashing: bool = False):
    return _make_dataframe(spark, table("pages", rows), clashing)


def _make_dataframe(spark, arrow_table: pa.Table, clashing: bool):
    for name in CONFLICTING_COLUMNS if clashing else []:
        arrow_table = arrow_table.append_column(
            name, pa.array(["extra"] * len(arrow_table), pa.string())
        )
    return arrow_to_df(spark, arrow_table)


def benchmark(spark, rows: list[tuple]):
    return arrow_to_df(spark, table("benchmark", rows))


def labels(spark, rows: list[tuple]):
    """Build a DataFrame from ``(doc_id, label)`` rows."""
    return (
        arrow_to_df(spark, table("labels", rows))
        .select("doc_id", "quality")
        .toDF("doc_id", "label")
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, a duplicate row and a reused id."""
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\r\n\x0b\x0c", "en", None),
        (4, "?! 42", "en", "b"),
        (5, "ÉCOLE İstanbul 東京 😀 é x \x00", "fr", "é"),
        (6, generate_text(6, 80), "en", "b"),
        (6, generate_text(6, 80), "en", "b"),
        (7, generate_text(7, 70), "en", "b"),
        (7, generate_text(8, 90), "en", "Z"),
        (None, generate_text(9, 60), "en", "a"),
        (8, "\n".join(generate_text(line, 1000) for line in range(120)), "en", "a"),
        (9, "x" * 300_000, "en", None),
    ]


def write_corpus(output_dir, **rows: list[tuple]) -> str:
    """Write all tables as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, rows.get(name, [])), output_dir / f"{name}.parquet")
    return str(output_dir)


def listed(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df) -> dict:
    return {row["doc_id"]: row for row in listed(df)}
