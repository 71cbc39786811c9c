"""Structured Streaming jobs: incremental ingest, quality routing,
incremental type-2 history, stateful de-duplication and fact appends.

Progress lives in checkpoint folders, so a stopped job resumes after its
last committed micro-batch; file sinks commit through their metadata log, so
a replayed batch never doubles rows.
"""
