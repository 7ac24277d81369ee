"""Structured Streaming jobs over the export: ingest, dedup, running totals, alerts.

Every query keeps its progress (and any aggregation state) in its checkpoint
folder. Outputs are either Spark's file sink, which commits each micro-batch
exactly once, or per-batch upserts that replace whole day partitions, which
give the same table when a batch is replayed after a failure.
"""
