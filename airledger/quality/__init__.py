"""Data quality checks and audits for landed files and raw tables."""
