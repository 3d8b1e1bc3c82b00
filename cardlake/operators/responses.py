"""Validate API responses before storage and extract their contents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.cards import MIN_HTTP_ERROR_STATUS
from cardlake.functions import documents, links

# Deduplication key: rows that share these columns are deliveries of the same response.
RESPONSE_KEY = ["run_id", "url"]


def annotate_responses(responses: DataFrame) -> DataFrame:
    """Add per-response validation and pagination columns. Spark prunes any that are unused.

    ``document``: the body as a variant, or null unless it is exactly one complete JSON value. If the body
    exceeds the variant limits, only the fields in the declared schema are kept.
    ``problem``: 'no_answer', 'http_error' or 'not_json'; null for a valid response.
    ``card_count``: the size of the cards array, 0 if it is missing, or null for an invalid response.
    ``next_url``: the next page's URL from the Link header.
    """
    parsed = _with_document(responses)
    failure_reason = (
        F.when(F.col("status").isNull(), "no_answer")
        .when(is_http_error(), "http_error")
        .when(F.col("document").isNull(), "not_json")
    )
    card_count = F.coalesce(
        F.array_size(documents.elements("document", "$.cards")), F.lit(0)
    )
    return parsed.withColumn("problem", failure_reason).withColumns(
        {
            "card_count": F.when(F.col("problem").isNull(), card_count),
            "next_url": links.extract_link_url("link", "next"),
        }
    )


def is_http_error() -> Column:
    """Return whether the API responded with an error status, or null if it did not respond."""
    return F.col("status") >= MIN_HTTP_ERROR_STATUS


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that pass validation, with their parsed ``document``."""
    parsed = _with_document(responses.filter(~is_http_error()))
    # Drop nulls with explode: a filter would be pushed down below the parsing step and parse every body again.
    valid_document = F.explode(
        F.when(F.col("document").isNotNull(), F.array("document"))
    )
    return parsed.withColumn("document", valid_document)


def explode_card_objects(responses: DataFrame) -> DataFrame:
    """Return one row per JSON object in the cards array of each valid response.

    ``card`` maps the object's keys to variants. ``position`` is the 1-based array index, counting non-object elements too.
    """
    cards = F.posexplode(documents.elements("document", "$.cards")).alias(
        "position", "card"
    )
    exploded = (
        filter_valid_responses(responses).select("*", cards).drop("body", "document")
    )
    typed = exploded.withColumns(
        {"position": F.col("position") + 1, "card": documents.members("card")}
    )
    return typed.filter(F.col("card").isNotNull())


def _with_document(responses: DataFrame) -> DataFrame:
    # JSON allows duplicate keys in an object (the last value is used), but Spark rejects them by default.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark stops parsing after the first value, so "{} junk" would pass. Wrap the body in an array followed
    # by a sentinel: the body is one complete JSON value if and only if the sentinel is the second element.
    sentinel = F.xxhash64("body").cast("string")
    wrapped_body = F.concat(
        F.lit("["), F.col("body"), F.lit(',"'), sentinel, F.lit('"]')
    )
    is_complete = F.try_variant_get("document", "$[1]", "string") == sentinel
    parsed = responses.withColumn("document", F.try_parse_json(wrapped_body))
    complete_document = F.when(
        is_complete, F.try_variant_get("document", "$[0]", "variant")
    )
    return parsed.withColumn(
        "document", complete_document.otherwise(documents.parse_oversized_page("body"))
    )
