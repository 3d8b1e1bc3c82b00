"""Full-text search over rules text, for query words and for mentions of other cards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.cards import MAX_SEARCH_RESULTS
from cardlake.functions.text import LETTERS_AND_DIGITS, is_non_empty, words
from cardlake.operators.joins import repartition_for_parallelism
from cardlake.operators.matching import find_candidate_pairs
from cardlake.operators.ranking import top_per_group
from cardlake.sources.tables import InputTables

_WORD_CHAR = f"[{LETTERS_AND_DIGITS}]"
_NON_WORD_CHAR = f"[^{LETTERS_AND_DIGITS}]"


def search_by_words(requests: DataFrame, cards: DataFrame) -> DataFrame:
    """For each distinct set of query words, return the top names whose text contains them all, ranked by term frequency."""
    query_words = F.sort_array(F.array_distinct(words("term", LETTERS_AND_DIGITS)))
    queries = (
        requests.select("term")
        .distinct()
        .select(query_words.alias("wanted"))
        .distinct()
    )
    texts = repartition_for_parallelism(
        cards.select("name", "text").dropna().distinct(), "name", "text"
    )
    texts = texts.select("name", words("text", LETTERS_AND_DIGITS).alias("words"))
    candidates = find_candidate_pairs(
        queries.withColumn("keys", F.col("wanted")),
        texts.withColumn("keys", F.col("words")),
    )

    has_all_words = F.forall("wanted", lambda word: F.array_contains("words", word))
    term_frequency = F.array_size(
        F.filter("words", lambda word: F.array_contains("wanted", word))
    ).cast("bigint")
    by_query_and_name = candidates.filter(has_all_words).groupBy(
        F.array_join("wanted", " ").alias("word_query"), "name"
    )
    scores = by_query_and_name.agg(F.max(term_frequency).alias("score"))
    top_matches = top_per_group(
        scores, ["word_query"], [F.desc("score"), "name"], MAX_SEARCH_RESULTS, "hit_no"
    )
    return top_matches.select("word_query", "hit_no", "name", "score")


def find_name_mentions(cards: DataFrame) -> DataFrame:
    """Count each name's rows whose text mentions another name, matching literally on word boundaries."""
    named_cards = cards.filter(is_non_empty("name"))
    names = named_cards.select(F.col("name").alias("mentioned_name")).distinct()
    texts = (
        named_cards.dropna(subset="text")
        .groupBy("name", "text")
        .agg(F.count("*").alias("rows"))
    )

    # A mentioned name appears as consecutive whole words in the text, so use word bigrams as join keys.
    # Names with fewer than two words fall back to their single word, or else to their characters.
    word_count = F.array_size("words")
    name_keys = (
        F.when(word_count > 1, _word_bigrams())
        .when(word_count == 1, F.col("words"))
        .otherwise(F.col("others"))
    )
    text_keys = F.concat(_word_bigrams(), "words", "others")
    candidates = find_candidate_pairs(
        _with_join_keys(names, "mentioned_name", name_keys),
        _with_join_keys(texts, "text", text_keys),
    )

    mentioned_name = F.col("mentioned_name")
    escaped_name = F.regexp_replace(mentioned_name, r"\p{Punct}", r"\\$0")
    is_whole_word_match = F.rlike(
        "text",
        F.concat(
            F.lit(rf"(?:\A|{_NON_WORD_CHAR})"), escaped_name, F.lit(f"(?!{_WORD_CHAR})")
        ),
    )
    mentions = candidates.filter(
        (F.col("name") != mentioned_name)
        & F.col("text").contains(mentioned_name)
        & is_whole_word_match
    )
    return mentions.groupBy("name", "mentioned_name").agg(
        F.sum("rows").alias("row_count")
    )


def _with_join_keys(df: DataFrame, text_column: str, keys: Column) -> DataFrame:
    """Add ``keys``, which may reference the ``words`` and ``others`` (non-word characters) extracted from ``text_column``."""
    token_columns = {
        "words": F.regexp_extract_all(text_column, F.lit(f"{_WORD_CHAR}+"), 0),
        "others": F.regexp_extract_all(text_column, F.lit(_NON_WORD_CHAR), 0),
    }
    return (
        repartition_for_parallelism(df, *df.columns)
        .withColumns(token_columns)
        .withColumn("keys", F.array_distinct(keys))
        .drop(*token_columns)
    )


def _word_bigrams() -> Column:
    next_words = F.slice("words", 2, F.array_size("words"))
    return F.array_compact(
        F.zip_with(
            "words",
            next_words,
            lambda first, second: F.concat(first, F.lit(" "), second),
        )
    )


def search_rules_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the logged terms as keyword searches over the rules text."""
    tables = InputTables(spark, data_dir)
    return search_by_words(tables.search_requests(), tables.served_cards())


def card_name_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each served card to the other cards mentioned in its rules text."""
    return find_name_mentions(InputTables(spark, data_dir).served_cards())
