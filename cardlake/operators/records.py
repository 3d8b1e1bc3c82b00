"""Flatten and clean pages of nested cards. Only `last_occurrences` triggers a shuffle."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.cards import SERVING_COLUMNS, SUBTYPE_SEPARATOR
from cardlake.functions import documents
from cardlake.operators.ranking import top_per_group


def parse_pages(pages: DataFrame, json_col: str = "page") -> DataFrame:
    """Parse the JSON page in ``json_col`` into a typed ``cards`` column."""
    schema = f"{documents.PAGE_TYPE.removesuffix('>')},_corrupt_record:string>"
    parsed = pages.withColumn(
        "parsed", F.from_json(json_col, schema, documents.UNLIMITED_JSON_OPTIONS)
    )
    cards_sql = documents.cards_sql("parsed.cards", "parsed._corrupt_record")
    return parsed.withColumn("cards", F.expr(cards_sql)).drop("parsed")


def explode_records(
    pages: DataFrame, array_col: str = "cards", record_col: str = "card"
) -> DataFrame:
    """Explode ``array_col`` into one row per element with a 1-based ``position``. Null or empty arrays yield no rows."""
    # An inner explode makes Spark infer a non-empty filter on the array, which parses the JSON twice.
    exploded = pages.select(
        "*", F.posexplode_outer(array_col).alias("position", record_col)
    ).drop(array_col)
    return exploded.filter(F.col("position").isNotNull()).withColumn(
        "position", F.col("position") + 1
    )


def flatten(df: DataFrame, record_col: str = "card") -> DataFrame:
    """Expand the struct ``record_col`` into top-level columns. A null struct yields null fields."""
    return df.select("*", f"{record_col}.*").drop(record_col)


def fill_null_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls with '' in the given string columns, or in all top-level string columns by default."""
    return df.fillna("", None if columns is None else list(columns))


def join_array(
    df: DataFrame, column: str = "subtypes", separator: str = SUBTYPE_SEPARATOR
) -> DataFrame:
    """Concatenate a string array into a delimited string. Null elements are skipped; a null array yields ''."""
    return df.withColumn(column, F.concat_ws(separator, column))


def filter_non_empty(df: DataFrame, column: str) -> DataFrame:
    """Keep the rows where ``column`` is neither null nor empty. Whitespace-only values are kept."""
    return df.filter(F.col(column) != "")


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names, as a database does with unquoted identifiers."""
    lowercase_names = [name.lower() for name in df.columns]
    duplicates = [name for name, count in Counter(lowercase_names).items() if count > 1]
    if duplicates:
        raise ValueError(f"Columns differ only in case: {', '.join(duplicates)}")
    return df.toDF(*lowercase_names)


def occurrences(pages: DataFrame) -> DataFrame:
    """Return one row per non-null card, with its fields, its position and the page-level columns."""
    return flatten(explode_records(pages).filter(F.col("card").isNotNull()))


def cast_fields_to_string(cards: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Concatenate ``subtypes`` into a string and replace nulls in ``fields`` with ''."""
    return fill_null_strings(join_array(cards), fields)


def clean(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per card with an image, selecting ``passthrough_cols`` followed by the serving columns.

    Values are not trimmed and cards are not deduplicated.
    """
    cards = filter_non_empty(occurrences(pages), "imageurl")
    return cast_fields_to_string(cards, SERVING_COLUMNS).select(
        *passthrough_cols, *SERVING_COLUMNS
    )


def last_occurrences(cards: DataFrame, *within: str) -> DataFrame:
    """Deduplicate by id within each ``within`` group, keeping the latest row by snapshot date, page and position."""
    latest_first = [
        F.desc(column)
        for column in ("snapshot_date", "page_id", "position")
        if column not in within
    ]
    return top_per_group(
        cards.filter(F.col("id").isNotNull()), [*within, "id"], latest_first, 1
    )
