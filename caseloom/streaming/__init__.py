"""Structured Streaming versions of the batch operators, for file sources.

Records can arrive months late and must still be processed, so no job uses a watermark. State is stored
per case or per record in RocksDB. Results don't depend on micro-batch boundaries, arrival order or restarts.
"""
