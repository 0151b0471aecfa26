"""Analytical queries over the emissions data.

Most take ``facts``, the country-year fact table, either materialized or built on the fly.
A country has one row per year, so windows partitioned by country are small. A year, region or
income level may contain any number of countries, so windows are never partitioned by those alone.
"""
