"""Structured Streaming jobs that update tables incrementally.

Late rows must never be dropped, so no job uses a watermark. State is kept in Spark's RocksDB state store and looked
up by key, and each micro-batch writes only its changes, so its cost does not depend on the size of the history.
"""
