"""Save and load fitted models, so that a model can be trained once and applied to any number of corpora.

A model's arrays are serialized to one NumPy archive, which is split into parts and written as Parquet to any
file system that Spark supports. Nothing is pickled, so loading a model never executes code from the file.
"""

import io
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

PART_BYTES = 1 << 22


def save_model(spark: SparkSession, model, path: str) -> None:
    """Write a `Tagger`, `QualityModel`, `LanguageModel` or `Bands` to the new directory ``path``."""
    archive = io.BytesIO()
    np.savez_compressed(
        archive, **{field.name: getattr(model, field.name) for field in fields(model)}
    )
    content = archive.getvalue()
    parts = [
        content[start : start + PART_BYTES]
        for start in range(0, len(content), PART_BYTES)
    ]
    table = pa.table(
        {
            "kind": [type(model).__name__] * len(parts),
            "part": range(len(parts)),
            "content": parts,
        }
    )
    spark.createDataFrame(table).write.parquet(path)


def load_model[Model](spark: SparkSession, kind: type[Model], path: str) -> Model:
    """Load the model that `save_model` wrote to ``path``. Its class must be ``kind``."""
    parts = spark.read.parquet(path).toArrow().sort_by("part")
    if set(parts["kind"].to_pylist()) != {kind.__name__}:
        raise ValueError(f"{path} holds no {kind.__name__}.")
    with np.load(
        io.BytesIO(b"".join(parts["content"].to_pylist())), allow_pickle=False
    ) as arrays:
        field_values = [(field, arrays[field.name]) for field in fields(kind)]
    return kind(
        **{
            field.name: value if field.type is np.ndarray else value.tolist()
            for field, value in field_values
        }
    )
