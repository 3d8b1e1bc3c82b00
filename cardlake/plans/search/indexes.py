"""Precomputed search indexes that avoid a full scan of the serving table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators.joins import skew_join
from cardlake.operators.matching import explode_ngrams
from cardlake.operators.ranking import top_per_group
from cardlake.plans.search.replay import count_names
from cardlake.scratch import checkpoint, new_scratch_path
from cardlake.sources.tables import InputTables
from cardlake.storage.versioned import VersionedTable

_LONGEST_PREFIX, _SUGGESTIONS = 8, 10


def suggestion_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the target table for `build_suggestions`."""
    return VersionedTable(
        spark, root, "prefix string, hit_no int, name string, row_count bigint"
    )


def build_suggestions(suggestions: VersionedTable, cards: DataFrame) -> None:
    """Overwrite the autocomplete table with the most frequent names for each short lowercase prefix."""
    names = (
        count_names(cards)
        .filter(F.col("name") != "")
        .withColumn("lowered", F.lower("name"))
    )
    prefix_lengths = F.sequence(
        F.lit(1), F.least(F.length("lowered"), F.lit(_LONGEST_PREFIX))
    )
    prefixes = names.withColumn("length", F.explode(prefix_lengths)).withColumn(
        "prefix", F.left("lowered", "length")
    )
    suggestions.overwrite(
        top_per_group(
            prefixes, ["prefix"], [F.desc("row_count"), "name"], _SUGGESTIONS, "hit_no"
        )
    )


def trigram_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the target table for `build_trigram_index`."""
    return VersionedTable(
        spark,
        root,
        "trigram string, name string, first_position int, name_count bigint",
    )


def build_trigram_index(index: VersionedTable, cards: DataFrame) -> None:
    """Overwrite the trigram index of card names. The index is sorted so that lookups skip most files."""
    names = checkpoint(
        count_names(cards).select("name", F.lower("name").alias("lowered"))
    )
    postings = (
        explode_ngrams(names, "lowered", (3,))
        .withColumnRenamed("gram", "trigram")
        .drop("lowered")
    )
    with_counts = skew_join(
        postings,
        postings.groupBy("trigram").agg(F.count("*").alias("name_count")),
        "trigram",
    )
    index.overwrite(
        with_counts.repartitionByRange("trigram", "name").sortWithinPartitions(
            "trigram", "name"
        )
    )


def find_names_containing(index: VersionedTable, substring: str) -> DataFrame:
    """Return the names containing the literal ``substring``, ignoring case, via its rarest trigram's postings."""
    lowered = substring.lower()
    if len(lowered) < 3:
        raise ValueError("The index serves texts of at least three characters.")
    postings = index.read().filter(
        F.col("trigram").isin([lowered[i : i + 3] for i in range(len(lowered) - 2)])
    )
    rarest_trigram = postings.agg(F.min_by("trigram", "name_count")).first()[0]
    return (
        index.read()
        .filter(
            (F.col("trigram") == rarest_trigram) & F.lower("name").contains(lowered)
        )
        .select("name")
    )


def name_autocomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the autocomplete table for the search box."""
    suggestions = suggestion_table(spark, new_scratch_path(spark, "suggestions"))
    build_suggestions(suggestions, InputTables(spark, data_dir).served_cards())
    return suggestions.read()


def name_trigram_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the trigram index of served card names."""
    index = trigram_table(spark, new_scratch_path(spark, "trigrams"))
    build_trigram_index(index, InputTables(spark, data_dir).served_cards())
    return index.read()
