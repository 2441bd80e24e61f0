"""Structured Streaming jobs that read from landing folders.

Deliveries can arrive months late and must still be processed, so no job uses a watermark. Running
aggregates are small (one row per customer and day or window) and are kept in Spark's state store.
Jobs that need event-level state keep it in partitioned tables instead, and each micro-batch reads
only the partitions it needs. See :mod:`stakewatch.streaming.sinks`.
"""
