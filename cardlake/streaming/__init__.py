"""Structured Streaming jobs that update tables incrementally as files arrive.

Late data is never dropped, so no job uses a watermark. To avoid unbounded streaming state, each job
stores its state in tables, and a micro-batch reads only the partitions it affects.

Each ``start_*`` function returns the running query. By default it stops once it has caught up; pass
a ``trigger`` such as ``{"processingTime": "1 minute"}`` to keep it running.
"""
