"""Rules text similarity: similar-card suggestions and topic clustering for browsing."""

import uuid

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions.text import words
from cardlake.operators.joins import repartition_for_parallelism
from cardlake.operators.neighbours import find_most_similar
from cardlake.operators.ranking import top_per_group
from cardlake.scratch import checkpoint, checkpoint_with_metric, new_scratch_path
from cardlake.sources.tables import InputTables
from cardlake.storage.versioned import VersionedTable

_LEAST_SIMILARITY, _SUGGESTIONS = 0.5, 5

NUM_TOPICS = 8
_NUM_TOP_WORDS = 10

# Feature hashing keeps the model size fixed without dropping any words from the vocabulary.
_NUM_FEATURES = 1 << 15


def find_similar_cards(cards: DataFrame, exact: bool = False) -> DataFrame:
    """For each name, return up to five others whose rules text word sets have a Jaccard similarity of at least 0.5."""
    texts = cards.select("name", "text").dropna().distinct()
    tokens = texts.select(
        F.col("name").alias("key"), F.explode(words("text")).alias("word")
    )
    token_sets = tokens.groupBy("key").agg(
        F.collect_set(F.xxhash64("word")).alias("items")
    )
    matches = find_most_similar(token_sets, _LEAST_SIMILARITY, _SUGGESTIONS, exact)
    return matches.toDF("name", "similar_name", "hit_no", "similarity")


def topic_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table of fitted topics, holding each topic's text count and most distinctive words."""
    return VersionedTable(
        spark, root, "theme int, text_count bigint, typical_words array<string>"
    )


def fit_topics(
    cards: DataFrame, topics: VersionedTable, num_topics: int = NUM_TOPICS
) -> DataFrame:
    """Cluster the distinct texts by their words with k-means, store the topics, and return each text's assignment.

    The table's ``model`` note holds the path of the saved pipeline, which can assign a topic to new ``words``.
    """
    text_counts = cards.groupBy("text").agg(F.count("*").alias("row_count"))
    texts = repartition_for_parallelism(text_counts, "text").withColumn(
        "words", F.array_distinct(words("text"))
    )
    texts, num_texts = checkpoint_with_metric(
        texts.filter(F.array_size("words") > 0), F.count("*")
    )
    if not num_texts:
        topics.overwrite(topics.read([]))
        return texts.select("text", "row_count", F.lit(0).alias("theme"))
    stages = [
        HashingTF(inputCol="words", outputCol="present", numFeatures=_NUM_FEATURES),
        Normalizer(inputCol="present", outputCol="features"),
        KMeans(k=num_topics, predictionCol="theme", seed=0, tol=1e-3, solver="row"),
    ]
    model = Pipeline(stages=stages).fit(texts)
    model_path = f"{topics.root}/_models/{uuid.uuid4().hex}"
    model.save(model_path)
    assignments = checkpoint(model.transform(texts).select(*texts.columns, "theme"))
    topics.overwrite(
        _describe_topics(assignments, model.stages[-1].summary.clusterSizes),
        {"model": model_path},
    )
    return assignments.drop("words")


def _describe_topics(assignments: DataFrame, cluster_sizes: list[int]) -> DataFrame:
    """For each topic, return the words whose mean weight in the topic most exceeds their mean weight in all texts."""
    weights = assignments.select(
        "theme",
        F.explode("words").alias("word"),
        (1 / F.sqrt(F.size("words"))).alias("weight"),
    )
    totals = weights.groupBy("theme", "word").agg(F.sum("weight").alias("weight"))
    cluster_size = F.lit(cluster_sizes)[F.col("theme")]
    mean_diff = F.col("weight") / cluster_size - F.sum("weight").over(
        Window.partitionBy("word")
    ) / sum(cluster_sizes)
    order_by = [F.desc("surplus"), "word"]
    top_words = top_per_group(
        totals.withColumn("surplus", mean_diff),
        ["theme"],
        order_by,
        _NUM_TOP_WORDS,
        "place",
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return (
        top_words.groupBy("theme")
        .agg(sorted_words.alias("typical_words"))
        .withColumn("text_count", cluster_size)
    )


def similar_card_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each served card, suggest the cards with the most similar rules text."""
    return find_similar_cards(InputTables(spark, data_dir).served_cards())


def cluster_card_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the rules texts of the served cards into topics."""
    return fit_topics(
        InputTables(spark, data_dir).served_cards(),
        topic_table(spark, new_scratch_path(spark, "themes")),
    )
