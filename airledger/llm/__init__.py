"""Prepare language model training data from a text corpus. See README.md in this package for a guide."""
