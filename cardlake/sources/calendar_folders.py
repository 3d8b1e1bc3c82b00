"""Read raw snapshots that other tools store as ``YYYY/MM/DD/cards_YYYY-MM-DD.json``, one page body per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_pages(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Read all pages under ``root`` as one feed, ready for a raw archive. A snapshot may be a file or a folder."""
    lines = spark.read.text(f"{root}/*/*/*/cards_*.json")
    date_string = F.regexp_extract(
        "_metadata.file_path", r".*/cards_(\d{4}-\d\d-\d\d)\.json", 1
    )
    return lines.filter(F.trim("value") != "").select(
        F.lit(feed).alias("feed"),
        date_string.cast("date").alias("snapshot_date"),
        F.monotonically_increasing_id().alias("page_id"),
        F.col("value").alias("page"),
    )
