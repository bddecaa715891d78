"""Structured Streaming jobs: continuous feature ingestion, a continuously maintained
current snapshot and continuous scoring.

All of them run with a checkpoint folder, so a stopped or crashed job restarts where it
left off. Parquet file sinks record each micro-batch's files in their metadata log only
once the batch is complete, so readers never see half-written batches and a retried
batch is neither lost nor repeated.
"""
