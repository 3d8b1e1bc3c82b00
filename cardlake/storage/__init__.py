"""Output storage: versioned folders, catalog tables and relational databases."""
