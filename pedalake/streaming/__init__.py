"""Structured Streaming jobs that keep landing files, bronze, silver and live counts up to date.

Trips can arrive months late and be corrected later still. None may be dropped, so a watermark could never evict
rows from Spark's state store. The jobs keep their state in month-partitioned tables instead, where old partitions
are only processed when late data affects them.
"""
