"""Readers of the export and its listings, the raw table, and report sinks."""

from cartwheel.sources.export import (
    export_day_counts,
    listed_shard_days,
    read_export,
    read_requests,
    read_shards,
    table_path,
)
from cartwheel.sources.raw import RawTable

__all__ = [
    "RawTable",
    "export_day_counts",
    "listed_shard_days",
    "read_export",
    "read_requests",
    "read_shards",
    "table_path",
]
