"""Batch jobs and reports.

Each has a reusable function that operates on DataFrames or storage layers, and a ``(spark, data_dir)``
entry point that runs it on a directory of input tables. Entry points that persist data write to a new
directory under ``spark.checkpoint.dir`` and return the result read back from there.
"""
