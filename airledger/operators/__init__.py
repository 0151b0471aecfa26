"""Domain-agnostic DataFrame operators designed for heavily skewed data."""
