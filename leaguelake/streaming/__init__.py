"""Structured Streaming jobs: incremental loads and continuous crawl processing.

Every job reads a landing folder of Parquet files as a stream, keeps its
progress in a checkpoint folder (restart-safe) and writes with batch-id
idempotent writes, so a micro-batch replayed after a failure writes the same
files again instead of adding rows twice.
"""
