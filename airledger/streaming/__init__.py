"""Streaming jobs that keep warehouse tables up to date.

Duplicates and revisions can arrive arbitrarily late, so no watermark is safe. Instead of keeping
every key in Spark's state store indefinitely, each micro-batch is checked against only those
partitions of the target table that could contain matching keys.
"""
