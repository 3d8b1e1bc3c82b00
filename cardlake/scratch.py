"""Checkpoints and intermediate results, written to shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cardlake.storage.files import Folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without that setting gets a `local_folder`.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = create_local_folder()
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def create_local_folder() -> str:
    """Create a local temporary folder that is deleted when Python exits. For local sessions only."""
    folder = tempfile.mkdtemp(prefix="cardlake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so that downstream steps can reuse it without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Like `checkpoint`, but also return the aggregate ``metric``, computed in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(df.observe(observation, metric.alias("measure")))
    return checkpointed, observation.get["measure"] or 0


class IterationState:
    """State of an iterative job, stored as a Parquet table that each iteration replaces.

    A checkpoint inherits its plan's size estimate, which every self-join squares, so planning
    many iterations ends up doing arithmetic on huge numbers. A table reports its actual size.
    """

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, new_scratch_path(spark, "loop"))
        self._passes = 0

    def advance(self, df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
        """Like `checkpoint_with_metric`, but delete the previous iteration's state, making it unreadable."""
        self._passes += 1
        path = f"{self._folder.path}/{self._passes}"
        observation = Observation()
        df.observe(observation, metric.alias("measure")).write.parquet(path)
        self._folder.remove(str(self._passes - 1))
        return (
            df.sparkSession.read.schema(df.schema).parquet(path),
            observation.get["measure"] or 0,
        )
