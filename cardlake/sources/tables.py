"""The six input tables, each stored as ``<name>.parquet`` in one folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardlake.cards import FIELDS, SERVING_SCHEMA, card_type

_PAGE_SCHEMA = "page_id bigint, snapshot_date date, feed string, landed_at timestamp_ntz, cards array<{}>"

# Columns recorded for each API request, excluding run metadata.
RESPONSE_SCHEMA = "url string, page int, fetched_at timestamp_ntz, elapsed_ms int, status int, link string, body string"

SCHEMAS = {
    "fetch_runs": "run_id bigint, feed string, start_url string, run_date date, started_at timestamp_ntz",
    "api_responses": f"run_id bigint, {RESPONSE_SCHEMA}",
    "raw_pages": _PAGE_SCHEMA.format(card_type()),
    "final_cards": f"snapshot_date date, {SERVING_SCHEMA}",
    "served_cards": SERVING_SCHEMA,
    "search_requests": (
        "request_id bigint, visitor_id bigint, requested_at timestamp_ntz, logged_at timestamp_ntz, term string"
    ),
}


@dataclass(frozen=True)
class InputTables:
    """Readers for the tables in ``folder``. Explicit schemas avoid triggering a schema inference job."""

    spark: SparkSession
    folder: str

    def fetch_runs(self) -> DataFrame:
        """Read the extract runs, with one row per run of a single feed."""
        return self._read("fetch_runs")

    def api_responses(self) -> DataFrame:
        """Read the API responses, keyed by run and URL. May contain duplicate rows."""
        return self._read("api_responses")

    def raw_pages(self, *fields: str) -> DataFrame:
        """Read the stored pages with only the given card fields (default: all fields).

        Spark does not prune multiple nested fields through an ``explode``, so this narrows the read schema instead.
        """
        return self._read("raw_pages", _PAGE_SCHEMA.format(card_type(fields or FIELDS)))

    def final_cards(self) -> DataFrame:
        """Read the cleaned snapshots that are ready for export."""
        return self._read("final_cards")

    def served_cards(self) -> DataFrame:
        """Read the most recently published serving table."""
        return self._read("served_cards")

    def search_requests(self) -> DataFrame:
        """Read the browser's search request log. May contain duplicate rows."""
        return self._read("search_requests")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read one table as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob so that the path can be either a single file or a folder.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def _read(self, name: str, schema: str | None = None) -> DataFrame:
        return self.spark.read.schema(schema or SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
