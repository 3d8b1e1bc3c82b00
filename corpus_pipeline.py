"""Pipeline that turns raw documents into training-ready shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. Results are checkpointed as Parquet in the shared directory, so losing an executor
recomputes at most part of one stage. Every stage processes texts without truncation, passes extra columns through
regardless of their names, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from cardlake.llm import decontamination, mixing, quality_rules, sharding, simhash
from cardlake.llm.frames import stored
from cardlake.llm.queries import (
    NUM_SHARDS,
    SOURCE_WEIGHTS,
    fit_corpus_bands,
    read_table,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or have an outlying compression ratio.

    The ratio bounds are fitted on all documents marked as good in the ``labels`` table. Null and empty texts count as
    too short. Rows are evaluated independently, so duplicate rows and null ids are kept.
    """
    return quality_rules.drop_low_quality(docs, bands=fit_corpus_bands(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null ids sort last, identical rows are deduplicated, and all texts without words form one cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with an item in the ``benchmark`` table.

    Null and empty texts never match. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each document appears zero to three times with the same id.

    Texts without words are dropped, null is treated as a regular source, and duplicate rows count as one document.
    """
    return mixing.select_mixed_documents(docs, mixing.mix_sources(docs, SOURCE_WEIGHTS))


def assign_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``epoch``, ``mix_offset``, ``shard`` and ``slot``, the row's position within its shard in mix order.

    Every row gets a slot, including rows with nulls. Duplicate rows are repeats of one document, one epoch apart.
    """
    return mixing.join_document_rows(
        sharding.assign_shards(
            mixing.reading_order(docs), NUM_SHARDS, order="mix_offset"
        ),
        docs,
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_to_weights),
    ("sharding", assign_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
