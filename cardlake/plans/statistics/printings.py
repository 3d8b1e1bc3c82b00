"""Statistics over card printings, deduplicated by id to the last occurrence."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.cards import DISPLAY_DEFAULTS
from cardlake.functions.costs import total_cost
from cardlake.functions.text import is_non_empty, default_if_empty, null_if_empty
from cardlake.operators.joins import skew_join
from cardlake.operators.ranking import most_common
from cardlake.operators.records import last_occurrences, occurrences
from cardlake.scratch import checkpoint
from cardlake.sources.tables import InputTables


def get_printings(pages: DataFrame) -> DataFrame:
    """Return the latest record for each card id."""
    return last_occurrences(occurrences(pages))


def build_portfolios(cards: DataFrame) -> DataFrame:
    """Compute each artist's card, name and feed counts, most common subtype, and rank by card count."""
    artist_cards = cards.withColumn(
        "artist", default_if_empty("artist", DISPLAY_DEFAULTS["artist"])
    )
    artist_cards = checkpoint(
        artist_cards.select(
            "artist", "name", "feed", _distinct_subtypes().alias("subtypes")
        )
    )
    artist_counts = artist_cards.groupBy("artist").agg(
        F.count("*").alias("card_count"),
        F.count_distinct("name").alias("name_count"),
        F.count_distinct("feed").alias("feed_count"),
    )
    subtype_counts = (
        artist_cards.select("artist", F.explode("subtypes").alias("subtype"))
        .groupBy("artist", "subtype")
        .count()
    )
    top_subtypes = subtype_counts.groupBy("artist").agg(
        most_common("subtype", "count").alias("top_subtype")
    )
    artists = checkpoint(artist_counts.join(top_subtypes, "artist", "left"))

    # N cards yield fewer than sqrt(2N) distinct card counts, so this unpartitioned window stays small.
    tie_counts = artists.groupBy("card_count").agg(F.count("*").alias("tied"))
    rank = F.sum("tied").over(Window.orderBy(F.desc("card_count"))) - F.col("tied") + 1
    ranks = tie_counts.select("card_count", rank.alias("artist_rank"))
    return skew_join(artists, ranks, "card_count").select(
        *artists.columns, "artist_rank"
    )


def compute_subtype_affinities(cards: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of subtypes that appear on the same card."""
    card_subtypes = cards.select(F.sort_array(_distinct_subtypes()).alias("subtypes"))
    # Generate pairs once per distinct subtype set. Pairs come only from within a card's short subtype list.
    subtype_sets = checkpoint(
        card_subtypes.groupBy("subtypes")
        .agg(F.count("*").alias("cards"))
        .filter(F.array_size("subtypes") > 0)
    )
    exploded = subtype_sets.select(
        "*", F.posexplode("subtypes").alias("index", "subtype_a")
    )
    remaining_subtypes = F.slice(
        "subtypes", F.col("index") + 2, F.array_size("subtypes")
    )
    pairs = exploded.withColumn("subtype_b", F.explode(remaining_subtypes))
    pair_counts = pairs.groupBy("subtype_a", "subtype_b").agg(
        F.sum("cards").alias("pair_cards")
    )

    subtype_counts = exploded.groupBy("subtype_a").agg(F.sum("cards"))
    for side in "ab":
        pair_counts = skew_join(
            pair_counts,
            subtype_counts.toDF(f"subtype_{side}", f"cards_{side}"),
            f"subtype_{side}",
            costly=True,
        )
    subtyped_card_count = subtype_sets.agg(F.sum("cards")).scalar()
    lift = (
        F.col("pair_cards").cast("double")
        * subtyped_card_count
        / (F.col("cards_a").cast("double") * F.col("cards_b"))
    )
    return pair_counts.select(
        "subtype_a", "subtype_b", "pair_cards", "cards_a", "cards_b", lift.alias("lift")
    )


def compute_cost_distribution(cards: DataFrame) -> DataFrame:
    """Count each feed's cards by total cost, with the cumulative share at or below that cost."""
    costs = cards.select("feed", total_cost("manacost").alias("total_cost"))
    cost_counts = (
        costs.groupBy("feed", "total_cost")
        .agg(F.count("*").alias("card_count"))
        .dropna(subset="total_cost")
    )
    feed_window = Window.partitionBy("feed")
    cumulative_share = F.sum("card_count").over(
        feed_window.orderBy("total_cost")
    ) / F.sum("card_count").over(feed_window)
    return cost_counts.withColumn("cumulative_share", cumulative_share)


def find_reprints(cards: DataFrame) -> DataFrame:
    """Return the names with multiple printings, with a summary of how the printings differ."""
    summary = (
        cards.filter(is_non_empty("name"))
        .groupBy("name")
        .agg(
            F.count("*").alias("printing_count"),
            F.count_distinct("feed").alias("feed_count"),
            F.count_distinct(null_if_empty("artist")).alias("artist_count"),
            F.count_distinct(null_if_empty("text")).alias("text_count"),
            F.array_join(
                F.sort_array(F.collect_set(null_if_empty("rarity"))), ", "
            ).alias("rarities"),
            F.count_if(is_non_empty("imageurl")).alias("with_image"),
        )
    )
    return summary.filter(F.col("printing_count") > 1)


def _distinct_subtypes() -> Column:
    return F.array_except("subtypes", F.array(F.lit(""), F.lit(None)))


def artist_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the artists by the number of cards they illustrated."""
    return build_portfolios(
        get_printings(
            InputTables(spark, data_dir).raw_pages("id", "name", "subtypes", "artist")
        )
    )


def subtype_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subtypes that co-occur on the same card."""
    return compute_subtype_affinities(
        get_printings(InputTables(spark, data_dir).raw_pages("id", "subtypes"))
    )


def cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of card costs in each feed."""
    return compute_cost_distribution(
        get_printings(InputTables(spark, data_dir).raw_pages("id", "manacost"))
    )


def reprint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the printings of each reprinted card name."""
    pages = InputTables(spark, data_dir).raw_pages(
        "id", "name", "text", "artist", "rarity", "imageurl"
    )
    return find_reprints(get_printings(pages))
