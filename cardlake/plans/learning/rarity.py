"""Predict a card's rarity from its type, cost and rules text when the feed omits it."""

import json
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.costs import total_cost
from cardlake.functions.text import is_non_empty, words
from cardlake.plans.statistics.printings import get_printings
from cardlake.scratch import checkpoint, new_scratch_path
from cardlake.sources.tables import InputTables
from cardlake.storage.files import Folder

FEATURE_FIELDS = ("type", "manacost", "subtypes", "text")

# Hold out one name in five. Splitting by name keeps reprints of a test card from leaking into the training set.
_TEST_SPLIT_MODULUS = 5

_NUM_HASH_FEATURES = 2048

_log = logging.getLogger(__name__)


def build_labelled_cards(pages: DataFrame) -> DataFrame:
    """Return each id with its ``rarity`` label, dataset ``split`` and feature ``tokens``."""
    is_held_out = (
        F.crc32(F.coalesce("name", F.lit("")).cast("binary")) % _TEST_SPLIT_MODULUS == 0
    )
    split = (
        F.when(~is_non_empty("rarity"), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    return get_printings(pages).select(
        "id", split.alias("split"), "rarity", _feature_tokens().alias("tokens")
    )


def train(cards: DataFrame, model_path: str) -> str | None:
    """Fit and save a model on the train split. Return its majority class, or None if the split is empty."""
    examples = (
        cards.filter(F.col("split") == "train").groupBy("tokens", "rarity").count()
    )
    class_counts = examples.groupBy("rarity").agg(F.sum("count").alias("cards"))
    rarities = [
        row.rarity for row in class_counts.orderBy(F.desc("cards"), "rarity").collect()
    ]
    if not rarities:
        return None
    # Square-root weights keep frequently reprinted cards from dominating the fit.
    label = F.array_position(F.lit(rarities), F.col("rarity")) - 1
    training_df = examples.select(
        "tokens", label.alias("label"), F.sqrt("count").alias("weight")
    )
    stages = [
        HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        ),
        LogisticRegression(
            weightCol="weight", regParam=0.003, standardization=False, maxIter=20
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_rarity", labels=rarities
        ),
    ]
    Pipeline(stages=stages).fit(checkpoint(training_df)).save(model_path)
    return rarities[0]


def predict(cards: DataFrame, model_path: str) -> DataFrame:
    """Add a ``predicted_rarity`` column using the saved model."""
    return (
        PipelineModel.load(model_path)
        .transform(cards)
        .select(*cards.columns, "predicted_rarity")
    )


def evaluate(predictions: DataFrame, majority_class: str) -> Row:
    """Return the ``accuracy`` on the test split and the ``baseline`` of always predicting ``majority_class``."""
    rarity = F.col("rarity")
    return (
        predictions.filter(F.col("split") == "test")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg((rarity == F.col("predicted_rarity")).cast("int")).alias("accuracy"),
            F.avg((rarity == majority_class).cast("int")).alias("baseline"),
        )
        .first()
    )


def _feature_tokens() -> Column:
    """Encode a card's features as distinct tokens such as ``type:relic`` and ``cost:3``."""
    features = {
        "type": words("type"),
        "subtype": F.col("subtypes"),
        "text": words("text"),
        "cost": F.array(total_cost("manacost")),
        "symbols": F.array(F.regexp_count("manacost", F.lit(r"\{"))),
        "lines": F.array(F.regexp_count("text", F.lit(r"\n"))),
    }
    return F.sort_array(
        F.array_distinct(
            F.concat(*(_prefix_tokens(tag, values) for tag, values in features.items()))
        )
    )


def _prefix_tokens(tag: str, values: Column) -> Column:
    strings = F.coalesce(values.cast("array<string>"), F.array())
    return F.transform(strings, lambda value: F.concat_ws(":", F.lit(tag), value))


def predict_missing_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, save it with its test accuracy and baseline, and predict every card's rarity."""
    pages = InputTables(spark, data_dir).raw_pages(
        "id", "name", "rarity", *FEATURE_FIELDS
    )
    cards = checkpoint(build_labelled_cards(pages))
    model_path = new_scratch_path(spark, "rarity-model")
    majority_class = train(cards, model_path)
    if majority_class is None:
        return cards.drop("tokens").withColumn(
            "predicted_rarity", F.lit(None).cast("string")
        )
    predictions = predict(cards, model_path).drop("tokens")
    metrics_json = json.dumps(evaluate(predictions, majority_class).asDict())
    Folder(spark, model_path).create("evaluation.json", metrics_json)
    _log.info("Rarity model in %s: %s", model_path, metrics_json)
    return predictions
