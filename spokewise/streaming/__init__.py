"""Structured Streaming jobs that keep stored tables up to date.

Changes may arrive weeks late and must not be dropped, so a watermark could never evict state from
Spark's state store, which would also keep a very large contract in a single partition. These jobs
keep their state in tables instead. Each micro-batch processes only the affected state, and detects
and redistributes its own hot keys.
"""
