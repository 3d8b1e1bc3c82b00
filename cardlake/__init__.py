"""Spark jobs that ingest a paginated card API into a date-partitioned archive and a searchable serving table."""
