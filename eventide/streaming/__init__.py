"""Structured Streaming forms of the jobs.

Each job reads one or two streams of landed Parquet files in landing order,
applies the batch rules with an event-time watermark, and writes its result
through an idempotent sink, so a restart from the checkpoint neither loses
nor repeats a row.
"""
