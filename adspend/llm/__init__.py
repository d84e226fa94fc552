"""Operators for preparing language-model training data, each over a DataFrame of any size."""
