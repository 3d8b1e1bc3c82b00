"""Machine learning models trained on card data."""
