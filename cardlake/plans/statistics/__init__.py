"""Aggregate statistics for the card catalogue."""
