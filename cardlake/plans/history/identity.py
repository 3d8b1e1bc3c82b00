"""Entity resolution for printings with multiple ids and artists with multiple spellings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.text import is_non_empty
from cardlake.operators.components import build_shared_key_edges, with_component_root
from cardlake.operators.edits import with_one_edit_keys
from cardlake.operators.joins import skew_join, repartition_for_parallelism
from cardlake.operators.ranking import most_common
from cardlake.operators.records import occurrences
from cardlake.scratch import checkpoint
from cardlake.sources.tables import InputTables

# Shorter names that differ by one letter are more likely to be different people than a typo.
_MIN_FUZZY_MATCH_LENGTH = 8


def build_identity_groups(pages: DataFrame) -> DataFrame:
    """Group ids into connected components, linking those that have ever shared a name and image."""
    cards = occurrences(pages).filter(F.col("id").isNotNull())
    card_variants = checkpoint(
        cards.groupBy("id", "name", "imageurl").agg(
            F.min("snapshot_date").alias("first_seen")
        )
    )
    edges = build_shared_key_edges(
        card_variants.filter(is_non_empty("name") & is_non_empty("imageurl")),
        "id",
        ["name", "imageurl"],
    )
    ids = card_variants.groupBy("id").agg(F.min("first_seen").alias("first_seen"))
    members = with_component_root(ids, "id", edges).withColumnRenamed(
        "root", "group_id"
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.min("first_seen").alias("group_first_seen")
    )
    return skew_join(members, groups, "group_id").select(
        "id", "group_id", "group_size", "group_first_seen"
    )


def group_artist_aliases(pages: DataFrame) -> DataFrame:
    """Group artist spellings into connected components, linking those that differ by case, spacing or one edit."""
    artist_counts = (
        occurrences(pages).groupBy("artist").agg(F.count("*").alias("card_count"))
    )
    normalized_name = F.trim(F.regexp_replace(F.lower("artist"), " +", " "))
    spellings = checkpoint(
        artist_counts.withColumn("form", normalized_name).filter(F.col("form") != "")
    )
    fuzzy_candidates = repartition_for_parallelism(
        spellings.filter(F.length("form") >= _MIN_FUZZY_MATCH_LENGTH).select("form"),
        "form",
    ).distinct()
    edges = build_shared_key_edges(
        with_one_edit_keys(fuzzy_candidates, "form"), "form", ["before", "after"]
    )
    members = with_component_root(spellings, "form", edges)
    groups = members.groupBy("root").agg(
        most_common("artist", "card_count").alias("main_artist"),
        F.count("*").alias("group_size"),
    )
    return skew_join(members, groups, "root").select(
        "artist", "card_count", "main_artist", "group_size"
    )


def card_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each printing a stable group id, even when its id and image are reissued."""
    return build_identity_groups(
        InputTables(spark, data_dir).raw_pages("id", "name", "imageurl")
    )


def artist_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spellings of each artist and pick the most frequent one as the display name."""
    return group_artist_aliases(InputTables(spark, data_dir).raw_pages("artist"))
