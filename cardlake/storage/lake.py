"""The storage layers of a data lake deployment, under a common root path."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from cardlake.scratch import new_scratch_path
from cardlake.storage.catalog import CardCatalog, ServingTable, unique_name
from cardlake.storage.layers import FinalLayer, RawArchive
from cardlake.storage.versioned import VersionedTable


@dataclass(frozen=True)
class Lake:
    """All outputs of the daily job. ``published`` tracks which run is being served for each feed."""

    raw: RawArchive
    catalog: CardCatalog
    final: FinalLayer
    serving: ServingTable
    published: VersionedTable

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, name: str = "cards", fmt: str = "json"
    ) -> "Lake":
        """Open the lake at ``root``. In SQL, served cards are exposed as ``name`` and raw cards as ``<name>_raw``."""
        raw = RawArchive(spark, f"{root}/raw")
        published_schema = (
            "feed string, run_id bigint, run_date date, started_at timestamp_ntz"
        )
        return cls(
            raw=raw,
            catalog=CardCatalog(raw, f"{name}_raw"),
            final=FinalLayer(
                spark,
                f"{root}/final",
                fmt,
                lineage="feed string, run_id bigint",
                key=["feed"],
            ),
            serving=ServingTable(
                spark,
                f"{root}/serving",
                name,
                extra="feed string, run_date date",
                key=["feed"],
            ),
            published=VersionedTable(spark, f"{root}/published", published_schema),
        )

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared scratch folder."""
        return cls.at(spark, new_scratch_path(spark, "lake"), unique_name("cards"))
