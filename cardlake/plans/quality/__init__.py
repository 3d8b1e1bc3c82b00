"""Data quality reports that detect problems in a snapshot before they reach users."""
