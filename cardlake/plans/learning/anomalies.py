"""Anomaly scoring of newly landed cards against earlier ones, to catch feed errors early.

Each card is described by coarse categorical features (the ``trait`` column), such as its image URL
pattern or name length. The model is a frequency profile of the feature values, and a card's score is
its self-information in bits, summed over the features. No validity rules are assumed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.cards import FIELDS, SUBTYPE_SEPARATOR
from cardlake.operators.joins import skew_join
from cardlake.operators.records import occurrences
from cardlake.scratch import new_scratch_path
from cardlake.sources.tables import InputTables
from cardlake.storage.versioned import VersionedTable

# A card is flagged for review if any of its feature values occurred in less than this fraction of earlier cards.
REVIEW_FRACTION = 0.002

_CARD_COLUMNS = ["page_id", "position", "snapshot_date", "feed", "id", "name"]


def profile_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table that `fit_profile` writes to."""
    return VersionedTable(spark, root, "trait string, value string, cards bigint")


def fit_profile(profile: VersionedTable, pages: DataFrame) -> None:
    """Overwrite the profile with the number of cards in ``pages`` per feature value."""
    profile.overwrite(
        _extract_features(pages)
        .groupBy("trait", "value")
        .agg(F.count("*").alias("cards"))
    )


def score(profile: VersionedTable, pages: DataFrame) -> DataFrame:
    """Return each card's anomaly ``score``, its rarest feature value as ``reason``, and a ``needs_review`` flag."""
    counts = profile.read()
    training_count = (
        counts.filter(F.col("trait") == "rarity").agg(F.sum("cards")).first()[0] or 0
    )
    # Additive smoothing: add 0.5 to every count so that unseen values get a small, non-zero probability.
    probability = (F.coalesce("cards", F.lit(0)) + 0.5) / (training_count + 1)
    features = skew_join(
        _extract_features(pages), counts, ["trait", "value"], "left"
    ).withColumn("share", probability)
    return features.groupBy(_CARD_COLUMNS).agg(
        F.round(F.sum(-F.log2("share")), 3).alias("score"),
        F.min(F.struct("share", F.concat_ws(": ", "trait", "value").alias("reason")))[
            "reason"
        ].alias("reason"),
        (F.min("share") < REVIEW_FRACTION).alias("needs_review"),
    )


def _extract_features(pages: DataFrame) -> DataFrame:
    cards = occurrences(pages).withColumns(
        {
            "subtypes_in_type": F.forall(
                "subtypes", lambda subtype: F.col("type").contains(subtype)
            ),
            "subtypes": F.array_join("subtypes", SUBTYPE_SEPARATOR),
        }
    )
    features = {
        f"{field} length": _magnitude_bucket(field)
        for field in FIELDS
        if field != "rarity"
    } | {
        "rarity": F.col("rarity"),
        "main type": F.substring_index("type", " \N{EM DASH}", 1),
        "subtypes are in the type": F.col("subtypes_in_type").cast("string"),
        "name case": _classify_letter_case("name"),
        "artist case": _classify_letter_case("artist"),
        "id form": _format_pattern("id"),
        "cost form": F.regexp_replace("manacost", r"(?:\{[0-9A-Z/]++\})++", "{}"),
        "image form": _format_pattern("imageurl"),
    }
    feature_structs = [
        F.struct(
            F.lit(feature).alias("trait"),
            F.coalesce(value, F.lit("missing")).alias("value"),
        )
        for feature, value in features.items()
    ]
    return cards.select(*_CARD_COLUMNS, F.inline(F.array(feature_structs)))


def _magnitude_bucket(field: str) -> Column:
    upper_bound = F.pow(2, F.floor(F.log2(F.length(field))) + 1).cast("bigint")
    return F.when(F.trim(field) == "", "blank").otherwise(
        F.concat(F.lit("below "), upper_bound.cast("string"))
    )


def _classify_letter_case(field: str) -> Column:
    value = F.col(field)
    return (
        F.when(value != F.trim(value), "padded")
        .when(value.rlike(r"\A\p{Lu}.*\p{Ll}"), "capitalised")
        .when(value.rlike(r"\p{Ll}"), "other")
        .when(value.rlike(r"\p{Lu}"), "upper")
        .when(value.isNotNull(), "no letters")
    )


def _format_pattern(field: str) -> Column:
    return F.regexp_replace(field, "[0-9A-Za-z]++", "x")


def score_unusual_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a profile on all earlier days and score the latest day's cards. A single day is scored against itself."""
    pages = InputTables(spark, data_dir).raw_pages()
    profile = profile_table(spark, new_scratch_path(spark, "profile"))
    day = F.col("snapshot_date")
    first_day, latest_day = (
        F.lit(bound).cast("date") for bound in pages.agg(F.min(day), F.max(day)).first()
    )
    fit_profile(profile, pages.filter((day < latest_day) | (day == first_day)))
    return score(profile, pages.filter(day == latest_day))
