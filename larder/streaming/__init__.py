"""Structured Streaming jobs for the product edit feed.

Edits can arrive weeks late and be redelivered at any time, so no job sets a watermark, which
would drop late data. As a result, state grows with the number of edits or products, so it is
stored in RocksDB instead of on the executor heap.
"""
