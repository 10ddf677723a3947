"""Structured Streaming jobs that incrementally update tables as input files arrive.

Export rows and scenes may arrive years late and must still be processed, so no job drops rows by
watermark. Each job persists its state in its own tables and updates them idempotently, so a batch
that Spark replays after a crash does not change the result.
"""
