"""Ingestion from the API into the raw archive, and validation of API responses."""
