"""Relational models of the archive, for analysts."""
