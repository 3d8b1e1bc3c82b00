"""Data sources: the input tables and the live API."""
