"""Structured Streaming jobs over folders of arriving record files.

Each job reads a file stream with an explicit schema, checkpoints its
progress under a caller-given folder, and writes idempotently: either
through Spark's file sink (exactly once via its commit log) or from
``foreachBatch`` into folders keyed by batch id, so a replayed batch
overwrites what it wrote before instead of adding to it.
"""
