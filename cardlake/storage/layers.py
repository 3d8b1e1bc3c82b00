"""The raw archive and the final layer, both partitioned by snapshot date."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlake.cards import SERVING_COLUMNS
from cardlake.functions import documents
from cardlake.operators.records import fill_null_strings
from cardlake.storage.clustered import PART_COLUMN, ClusteredTable

# Ingestion metadata stored with each page. All fields are nullable.
PAGE_HEADER_SCHEMA = (
    "feed string, page_id bigint, run_id bigint, url string, landed_at timestamp_ntz"
)

# The JSON reader schema for an archive line, and the SQL expression that extracts its cards.
LINE_SCHEMA = (
    f"{PAGE_HEADER_SCHEMA}, page {documents.PAGE_TYPE}, _corrupt_record string"
)
LINE_CARDS_SQL = documents.cards_sql("page.cards", "_corrupt_record", key="page")

# With an explicit encoding, type-mismatched values are read as compact JSON regardless of the API's whitespace.
LINE_OPTIONS = {"encoding": "UTF-8"} | documents.UNLIMITED_JSON_OPTIONS

# Write every header field, even if null, and keep microsecond timestamp precision.
_HEADER_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_PAGE_KEY_DELIMITER = ',"page":'

# Pages repeat their JSON keys, so even the fastest level compresses well. Gzip files are not splittable,
# so large parts are written as multiple files.
_FILE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 20_000,
}

# Partition columns encoded in the archive's folder names.
_PARTITION_SCHEMA = f"snapshot_date date, {PART_COLUMN} bigint"

# The final layer preserves the API's field names, including their case.
FINAL_SCHEMA = "name string, subtypes string, text string, artist string, rarity string, imageUrl string"


class RawArchive(ClusteredTable):
    """Pages stored as gzipped JSON Lines: ``{"feed": ..., "page_id": ..., ..., "page": <raw payload>}``.

    `read` and the write methods treat ``page`` as text, preserving every field, including those not in the schema.
    `pages` parses it. Each day's files are clustered by feed. Uncompressed files can also be read.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = f"{PAGE_HEADER_SCHEMA}, page string, snapshot_date date"
        super().__init__(spark, root, schema, "snapshot_date", "json", key=["feed"])
        self._header = StructType.fromDDL(PAGE_HEADER_SCHEMA)

    def pages(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the pages for ``days`` (default: all) with a typed ``cards`` column."""
        return self.pages_in(self._paths(days)).drop(PART_COLUMN)

    def pages_in(self, folders: Sequence[str]) -> DataFrame:
        """Read pages like `pages`, but from the given archive folders and including the ``part`` column."""
        lines_df = self._scan(
            list(folders),
            StructType.fromDDL(f"{LINE_SCHEMA}, {_PARTITION_SCHEMA}"),
            "json",
            **LINE_OPTIONS,
        )
        # If Spark cannot parse a line at all, the header is null too, so recover it from the corrupt record.
        recovered_header = F.from_json(
            F.concat(
                F.substring_index("_corrupt_record", _PAGE_KEY_DELIMITER, 1), F.lit("}")
            ),
            self._header,
        )
        header_columns = [
            F.coalesce(name, recovered_header[name]).alias(name)
            for name in self._header.names
        ]
        return lines_df.select(
            "snapshot_date",
            *header_columns,
            F.expr(LINE_CARDS_SQL).alias("cards"),
            PART_COLUMN,
        )

    def inferred_pages(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read pages like `pages`, but infer the schema so ``page`` is a struct of every field found in any page.

        Schema inference takes an extra pass over the files. Keys that differ only in case require the session
        setting ``spark.sql.caseSensitive``.
        """
        return (
            self.spark.read.option("basePath", self.root)
            .json(self._paths(days))
            .drop("write", PART_COLUMN)
        )

    def import_pages(self, pages_df: DataFrame) -> None:
        """Write pages that have a typed ``cards`` column, overwriting their date partitions."""
        # Range partitioning scans its input twice, so serialize the pages afterwards.
        self.replace(
            self._placed(pages_df).withColumn("page", documents.encode_page("cards"))
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        missing_fields = [
            field for field in self._header if field.name not in df.columns
        ]
        return super()._placed(
            df.withColumns(
                {
                    field.name: F.lit(None).cast(field.dataType)
                    for field in missing_fields
                }
            )
        )

    def _save(self, df: DataFrame, path: str) -> None:
        header = F.to_json(
            F.struct(self._header.names).cast(self._header), _HEADER_OPTIONS
        )
        line_prefix = F.regexp_replace(header, r"\}\z", _PAGE_KEY_DELIMITER)
        # Valid JSON has line breaks only between tokens, so replacing them with spaces is safe.
        single_line_page = F.replace(
            F.replace("page", F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
        )
        lines_df = df.select(
            F.concat(line_prefix, single_line_page, F.lit("}")), *self._folder_columns
        )
        lines_df.write.options(**_FILE_OPTIONS).partitionBy(self._folder_columns).text(
            path
        )

    def _load(self, paths: list[str]) -> DataFrame:
        lines_df = self._scan(
            paths, StructType.fromDDL(f"value string, {_PARTITION_SCHEMA}"), "text"
        )
        # Quotes inside header values are escaped, so the first match is always the page key.
        split_df = lines_df.withColumn(
            "opening", F.substring_index("value", _PAGE_KEY_DELIMITER, 1)
        )
        page_start = F.octet_length("opening") + len(_PAGE_KEY_DELIMITER) + 1
        page = F.substring(
            F.col("value").cast("binary"),
            page_start,
            F.octet_length("value") - page_start,
        ).cast("string")
        header = F.from_json(F.concat("opening", F.lit("}")), self._header)
        parsed_df = split_df.select(
            header.alias("header"), page.alias("page"), *self._folder_columns
        )
        return parsed_df.select("header.*", "page", *self._folder_columns)


class FinalLayer(ClusteredTable):
    """Cleaned cards, read and written in the format given by ``fmt``.

    ``lineage`` is DDL for additional columns that identify a card's source. These can be used in ``key``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fmt: str = "json",
        lineage: str = "",
        key: Sequence[str] = (),
    ):
        schema = ", ".join(filter(None, ["snapshot_date date", lineage, FINAL_SCHEMA]))
        super().__init__(spark, root, schema, "snapshot_date", fmt, key)
        self.lineage = [
            name
            for name in self.schema.names[1:]
            if name.lower() not in SERVING_COLUMNS
        ]

    def _load(self, paths: list[str]) -> DataFrame:
        # CSV does not distinguish empty strings from nulls, and cleaned cards never contain nulls.
        df = super()._load(paths)
        return fill_null_strings(df, SERVING_COLUMNS) if self.fmt == "csv" else df
