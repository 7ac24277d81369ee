"""Loading the export into the day-partitioned raw table.

Incremental ingest loads only the days of a requested range that the raw
table lacks, in one scan and one write for all of them, after checking that
every requested day has a shard. Re-running it changes nothing. The same
building blocks rebuild the table, plan a load without writing, replay the
log of load requests and reload days whose shard was rewritten.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.calendar import day_spine
from cartwheel.operators.flatten import flatten_events
from cartwheel.session import fresh_dir
from cartwheel.sources.export import (
    export_day_counts,
    listed_shard_days,
    read_export,
    read_requests,
    read_shards,
)
from cartwheel.sources.raw import RawTable

DEFAULT_START = "20201101"
DEFAULT_END = "20210131"


class ShardMissingError(RuntimeError):
    """A requested day has no shard table; the run wrote nothing."""


@dataclass
class IngestResult:
    """What one ingest run did: the requested, loaded and skipped days and rows written."""

    days_requested: list[str] = field(default_factory=list)
    days_loaded: list[str] = field(default_factory=list)
    days_skipped: list[str] = field(default_factory=list)
    rows_written: int = 0

    def summary(self, spark: SparkSession) -> DataFrame:
        """The run as a one-row table, for logging next to the loaded data."""
        return spark.createDataFrame(
            [(len(self.days_requested), len(self.days_loaded), len(self.days_skipped), self.rows_written)],
            "days_requested long, days_loaded long, days_skipped long, rows_written long",
        )


def day_list(start_day: str, end_day: str) -> list[str]:
    """The ``YYYYMMDD`` days from start to end inclusive; empty when reversed."""
    a = _dt.datetime.strptime(start_day, "%Y%m%d").date()
    b = _dt.datetime.strptime(end_day, "%Y%m%d").date()
    return [(a + _dt.timedelta(days=i)).strftime("%Y%m%d") for i in range((b - a).days + 1)]


def spine(spark: SparkSession, start_day: str, end_day: str) -> DataFrame:
    """One row per day of the range, as ``event_date`` strings."""
    return spark.range(1).select(F.explode(day_spine(start_day, end_day)).alias("event_date"))


def incremental_ingest(
    spark: SparkSession,
    export: DataFrame,
    shards: DataFrame,
    raw: RawTable,
    start_day: str = DEFAULT_START,
    end_day: str = DEFAULT_END,
    run_time: _dt.datetime | None = None,
    as_of: Column | None = None,
) -> IngestResult:
    """Load the requested days that the raw table lacks.

    Fails with :class:`ShardMissingError` before writing anything when a
    requested day has no shard. Days already holding rows are skipped; all
    other days are read in one scan and written in one job. A shard without
    rows writes nothing, so that day is tried again by later runs.
    """
    days = day_list(start_day, end_day)
    if not days:
        return IngestResult()
    requested = spine(spark, start_day, end_day)
    listed = listed_shard_days(shards, as_of).select("event_date")
    missing = sorted(r[0] for r in requested.join(listed, "event_date", "left_anti").collect())
    if missing:
        raise ShardMissingError(f"no shard for {len(missing)} requested day(s): {', '.join(missing[:10])}")
    present = raw.days_present(days)
    todo = [d for d in days if d not in present]
    result = IngestResult(days_requested=days, days_loaded=todo, days_skipped=[d for d in days if d in present])
    if todo:
        rows = export.where(F.col("event_date").isin(todo))
        result.rows_written = raw.load_rows(raw.write_days(flatten_events(rows, run_time)))
    return result


def ingest_previous_day(
    spark: SparkSession,
    export: DataFrame,
    shards: DataFrame,
    raw: RawTable,
    run_date: _dt.date,
    run_time: _dt.datetime | None = None,
) -> IngestResult:
    """The scheduled load: only the day before ``run_date``."""
    day = (run_date - _dt.timedelta(days=1)).strftime("%Y%m%d")
    return incremental_ingest(spark, export, shards, raw, day, day, run_time)


def rebuild_raw_events(
    export: DataFrame, shards: DataFrame, raw: RawTable, run_time: _dt.datetime | None = None
) -> None:
    """Replace the whole raw table with every row of every listed daily shard."""
    listed = listed_shard_days(shards).select("event_date")
    rows = export.join(F.broadcast(listed), "event_date", "left_semi")
    raw.replace_all(flatten_events(rows, run_time))


def ingest_plan(
    spark: SparkSession,
    export: DataFrame,
    shards: DataFrame,
    start_day: str = "20201201",
    end_day: str = "20210205",
    loaded_from: str = DEFAULT_START,
    loaded_to: str = "20201231",
) -> DataFrame:
    """Dry run: for each requested day, 'load', 'skip' or 'missing_shard'.

    The loaded days are given as a range whose load wrote every day that the
    export has rows for. Nothing is written.
    """
    req = spine(spark, start_day, end_day)
    listed = listed_shard_days(shards).select("event_date", F.lit(True).alias("_listed"))
    counts = export.where(F.col("event_date").between(start_day, end_day)).transform(export_day_counts)
    out = req.join(listed, "event_date", "left").join(counts, "event_date", "left")
    shard_listed = F.coalesce(F.col("_listed"), F.lit(False))
    rows = F.coalesce(F.col("export_rows"), F.lit(0)).cast("long")
    loaded = F.col("event_date").between(loaded_from, loaded_to) & (rows > 0)
    return out.select(
        "event_date",
        shard_listed.alias("shard_listed"),
        rows.alias("export_rows"),
        loaded.alias("already_loaded"),
        F.when(~shard_listed, "missing_shard").when(loaded, "skip").otherwise("load").alias("action"),
    )


def replay_decisions(export: DataFrame, shards: DataFrame, requests: DataFrame) -> DataFrame:
    """What each logged request did to the raw table when run in request order.

    A request fails, writing nothing, when one of its days had no shard
    created by its request time; whether it fails depends on nothing else.
    Each day with export rows is loaded by the first successful request that
    covers it and skipped by later ones; a day whose shard has no rows is
    "loaded" with zero rows by every successful request covering it.

    One row per (request, requested day): request_id, requested_at, status,
    event_date, export_rows, action ('load', 'skip' or 'none' on failure),
    rows_loaded.
    """
    pairs = requests.select(
        "request_id",
        "requested_at",
        F.explode_outer(day_spine_col("start_day", "end_day")).alias("event_date"),
    )
    listed = listed_shard_days(shards).select("event_date", F.col("created_at").alias("_created"))
    days = pairs.where(F.col("event_date").isNotNull()).join(listed, "event_date", "left")
    has_shard = F.coalesce(F.col("_created") <= F.col("requested_at"), F.lit(False))
    status = (
        days.groupBy("request_id")
        .agg(F.min(has_shard.cast("int")).alias("_ok"))
        .select("request_id", F.when(F.col("_ok") == 1, "ok").otherwise("failed").alias("status"))
    )
    counts = export_day_counts(export)
    decided = (
        days.join(status, "request_id")
        .join(counts, "event_date", "left")
        .withColumn("export_rows", F.coalesce(F.col("export_rows"), F.lit(0)).cast("long"))
    )
    # The first successful request covering a day with rows loads it. Requests
    # form a small log, so this window per day holds at most one row per request.
    first = F.min(F.when(F.col("status") == "ok", F.col("request_id"))).over(Window.partitionBy("event_date"))
    action = (
        F.when(F.col("status") != "ok", "none")
        .when(F.col("export_rows") == 0, "load")
        .when(F.col("request_id") == first, "load")
        .otherwise("skip")
    )
    return decided.select(
        "request_id",
        "requested_at",
        "status",
        "event_date",
        "export_rows",
        action.alias("action"),
        F.when(action == "load", F.col("export_rows")).otherwise(F.lit(0)).cast("long").alias("rows_loaded"),
    )


def day_spine_col(start: str, end: str) -> Column:
    """Per-row day range between two ``YYYYMMDD`` columns; empty when reversed."""
    a = F.to_date(F.col(start), "yyyyMMdd")
    b = F.to_date(F.col(end), "yyyyMMdd")
    seq = F.when(a <= b, F.sequence(a, b)).otherwise(F.array().cast("array<date>"))
    return F.transform(seq, lambda d: F.date_format(d, "yyyyMMdd"))


def replay_summary(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """One row per request: status, day counts, rows written, raw size after it."""
    per = decisions.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_days"),
        F.count_if(F.col("action") == "load").alias("_loaded"),
        F.count_if(F.col("action") == "skip").alias("_skipped"),
        F.sum("rows_loaded").alias("_rows"),
    )
    base = requests.select(
        "request_id",
        F.size(day_spine_col("start_day", "end_day")).cast("long").alias("days_requested"),
    ).join(per, "request_id", "left")
    failed = F.coalesce(F.col("_loaded") + F.col("_skipped") != F.col("_days"), F.lit(False))
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("long")
    # The log is a fixed-size list of requests, so a running total over it is small.
    running = Window.orderBy("request_id").rowsBetween(Window.unboundedPreceding, 0)
    return base.select(
        "request_id",
        F.when(failed, "failed").otherwise("ok").alias("status"),
        "days_requested",
        F.when(failed, 0).otherwise(F.coalesce(F.col("_loaded"), F.lit(0))).cast("long").alias("days_loaded"),
        F.when(failed, 0).otherwise(F.coalesce(F.col("_skipped"), F.lit(0))).cast("long").alias("days_skipped"),
        rows.alias("rows_written"),
        F.sum(rows).over(running).cast("long").alias("raw_rows_after"),
    )


def replay_load_requests(
    export: DataFrame,
    shards: DataFrame,
    requests: DataFrame,
    raw: RawTable,
    summary_path: str,
    run_time: _dt.datetime | None = None,
) -> DataFrame:
    """Replay the request log against ``raw`` and write the per-request summary.

    All loaded days are written in one job, each day with all its export
    rows; the summary is written first, so a restart recomputes the same
    decisions and the same final table.
    """
    decisions = replay_decisions(export, shards, requests)
    summary = replay_summary(requests, decisions)
    summary.write.mode("overwrite").parquet(summary_path)
    loaded = decisions.where((F.col("action") == "load") & (F.col("rows_loaded") > 0)).select("event_date")
    rows = export.join(F.broadcast(loaded.distinct()), "event_date", "left_semi")
    raw.write_days(flatten_events(rows, run_time))
    return summary


def load_log(decisions: DataFrame) -> DataFrame:
    """Which request loaded each day with rows, and when it was requested."""
    return decisions.where((F.col("action") == "load") & (F.col("rows_loaded") > 0)).select(
        "event_date",
        F.col("request_id").alias("loaded_by_request_id"),
        F.col("requested_at").alias("loaded_at"),
        F.col("rows_loaded"),
    )


def stale_days(log: DataFrame, shards: DataFrame, export: DataFrame) -> DataFrame:
    """Loaded days whose shard was rewritten after the request that loaded them."""
    listed = listed_shard_days(shards).select("event_date", F.col("last_modified_at").alias("shard_modified_at"))
    counts = export_day_counts(export)
    return (
        log.join(listed, "event_date")
        .where(F.col("shard_modified_at") > F.col("loaded_at"))
        .join(counts, "event_date", "left")
        .select(
            "event_date",
            "loaded_by_request_id",
            "loaded_at",
            "shard_modified_at",
            F.coalesce(F.col("export_rows"), F.lit(0)).cast("long").alias("rows_reloaded"),
        )
    )


def reload_changed_days(
    export: DataFrame, shards: DataFrame, log: DataFrame, raw: RawTable, run_time: _dt.datetime | None = None
) -> DataFrame:
    """Replace the raw partitions of stale days with their shard's current rows."""
    stale = stale_days(log, shards, export)
    days = [r[0] for r in stale.select("event_date").collect()]
    if days:
        # A shard rewritten to no rows empties its day.
        raw.write_days(flatten_events(export.where(F.col("event_date").isin(days)), run_time), days)
    return stale


# ---------------------------------------------------------------- jobs


def incremental_ingest_job(
    spark: SparkSession,
    source_dir: str,
    raw_path: str | None = None,
    start_day: str = DEFAULT_START,
    end_day: str = DEFAULT_END,
    run_time: _dt.datetime | None = None,
) -> DataFrame:
    """Run one incremental ingest into ``raw_path`` (a new folder by default) and return the table."""
    raw = RawTable(spark, raw_path or fresh_dir(spark, "raw_events"))
    incremental_ingest(spark, read_export(spark, source_dir), read_shards(spark, source_dir), raw, start_day, end_day, run_time)
    return raw.read()


def ingest_previous_day_job(
    spark: SparkSession,
    source_dir: str,
    run_date: _dt.date = _dt.date(2021, 1, 16),
    raw_path: str | None = None,
    run_time: _dt.datetime | None = None,
) -> DataFrame:
    raw = RawTable(spark, raw_path or fresh_dir(spark, "raw_events"))
    ingest_previous_day(spark, read_export(spark, source_dir), read_shards(spark, source_dir), raw, run_date, run_time)
    return raw.read()


def rebuild_raw_events_job(
    spark: SparkSession, source_dir: str, raw_path: str | None = None, run_time: _dt.datetime | None = None
) -> DataFrame:
    raw = RawTable(spark, raw_path or fresh_dir(spark, "raw_events"))
    rebuild_raw_events(read_export(spark, source_dir), read_shards(spark, source_dir), raw, run_time)
    return raw.read()


def ingest_plan_job(spark: SparkSession, source_dir: str, **params) -> DataFrame:
    return ingest_plan(spark, read_export(spark, source_dir), read_shards(spark, source_dir), **params)


def replay_load_requests_job(
    spark: SparkSession, source_dir: str, work_dir: str | None = None, run_time: _dt.datetime | None = None
) -> DataFrame:
    work = work_dir or fresh_dir(spark, "replay")
    export, shards, requests = (
        read_export(spark, source_dir),
        read_shards(spark, source_dir),
        read_requests(spark, source_dir),
    )
    replay_load_requests(export, shards, requests, RawTable(spark, f"{work}/raw_events"), f"{work}/load_summary", run_time)
    return spark.read.parquet(f"{work}/load_summary")


def reload_changed_days_job(
    spark: SparkSession, source_dir: str, work_dir: str | None = None, run_time: _dt.datetime | None = None
) -> DataFrame:
    work = work_dir or fresh_dir(spark, "reload")
    export, shards, requests = (
        read_export(spark, source_dir),
        read_shards(spark, source_dir),
        read_requests(spark, source_dir),
    )
    raw = RawTable(spark, f"{work}/raw_events")
    replay_load_requests(export, shards, requests, raw, f"{work}/load_summary", run_time)
    log = load_log(replay_decisions(export, shards, requests))
    log.write.mode("overwrite").parquet(f"{work}/load_log")
    stale = reload_changed_days(export, shards, spark.read.parquet(f"{work}/load_log"), raw, run_time)
    stale.write.mode("overwrite").parquet(f"{work}/reloaded_days")
    return spark.read.parquet(f"{work}/reloaded_days")
