"""Structured Streaming jobs: continuous ingestion and live monitoring.

Sources are landing folders of Parquet (or export) files read with
``readStream``; state lives in Spark's checkpointed state store and in
keyed Parquet tables that each micro-batch updates idempotently, so a job
stopped at any point resumes from its checkpoint without loss or double
counting.
"""
