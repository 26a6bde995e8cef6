"""Structured Streaming jobs that update tables incrementally.

Snapshots and ratings can arrive days late and must still be processed, so a watermark could never
evict their state. The jobs keep state in tables instead of the state store: each micro-batch reads
only the affected date partitions and key buckets, and writes only the rows that change.
"""
