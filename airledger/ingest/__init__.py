"""Loaders that ingest landing zone files into raw tables."""
