"""Inputs of the marts: raw rows and staged events over a day range.

Marts read the staged view of the raw table. When run straight from an
export folder, the raw rows of the range are derived lazily (flatten of the
range's shards), so the date filter and column pruning reach the export scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators.flatten import flatten_events
from cartwheel.operators.staging import stage_events
from cartwheel.plans.ingest import DEFAULT_END, DEFAULT_START
from cartwheel.sources.export import read_export, shard_range

STAGING_VIEW = "stg_events"


def raw_from_export(
    export: DataFrame,
    start_day: str | None = DEFAULT_START,
    end_day: str | None = DEFAULT_END,
    run_time: _dt.datetime | None = None,
) -> DataFrame:
    """The raw rows an ingest of the range would hold, without writing them."""
    return flatten_events(shard_range(export, start_day, end_day), run_time)


def staged_from_source(
    spark: SparkSession,
    source_dir: str,
    start_day: str | None = DEFAULT_START,
    end_day: str | None = DEFAULT_END,
    run_time: _dt.datetime | None = None,
) -> DataFrame:
    """Staged events of the range, read from an export folder; None leaves a side of it open."""
    return stage_events(raw_from_export(read_export(spark, source_dir), start_day, end_day, run_time))


def publish_staging(staged: DataFrame, name: str = STAGING_VIEW) -> DataFrame:
    """Publish staged events as a session view; it stays lazy."""
    staged.createOrReplaceTempView(name)
    return staged


def stg_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged events of the default range, published as the ``stg_events`` view."""
    publish_staging(staged_from_source(spark, source_dir))
    return spark.table(STAGING_VIEW)
