"""Card browser queries, for single requests and for batch replay of the request log."""
