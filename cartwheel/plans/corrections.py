"""Correcting what was loaded: erase devices, undo a load, and take over only the rows that a shard's rewrite changes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.calendar import format_day, local_day_of_micros
from cartwheel.functions.keys import changed_days, row_digest
from cartwheel.operators.flatten import flat_columns, load_time
from cartwheel.operators.staging import stage_events
from cartwheel.plans.daily_run import write_table
from cartwheel.plans.ingest import DEFAULT_END, DEFAULT_START, incremental_ingest
from cartwheel.plans.marts import daily_metrics, sorted_mart, top_products, weekly_metrics
from cartwheel.plans.reports import export_reports, report_table
from cartwheel.schemas import RAW_COLUMNS
from cartwheel.session import fresh_dir
from cartwheel.sources.export import read_export, read_shards
from cartwheel.sources.raw import RawTable
from cartwheel.sources.versioned import VersionedTable

MARTS = {"Daily Metrics": "daily_metrics", "Weekly Metrics": "weekly_metrics", "Top Products": "top_products"}
EVENT_COLUMNS = [c for c in RAW_COLUMNS if c != "ingested_at"]


def build_marts(export: DataFrame, raw: RawTable, warehouse: str) -> None:
    """Replace the three marts by those of the days in the raw table, without erased devices."""
    staged = stage_events(raw.read())
    sold = export.where(F.col("event_date").isin(sorted(raw.version().parts)))
    if (erased := raw.erased_devices()) is not None:
        sold = sold.join(erased, "user_pseudo_id", "left_anti")
    marts = {
        "daily_metrics": daily_metrics(staged),
        "weekly_metrics": weekly_metrics(staged),
        "top_products": top_products(sold, None, None),
    }
    for name, mart in marts.items():
        write_table(sorted_mart(name, mart), f"{warehouse}/{name}")


def erase_devices(export: DataFrame, raw: RawTable, devices: DataFrame, warehouse: str) -> DataFrame:
    """Erase all events of the devices (user_pseudo_id) from the raw table and the marts, and keep later loads from bringing them back.

    Returns (event_date, rows_before, rows_removed, rows_left) for each day that lost rows.
    """
    changed = raw.erase(devices)
    build_marts(export, raw, warehouse)
    return changed


def warehouse_tables(spark: SparkSession, warehouse: str) -> dict[str, VersionedTable]:
    """Every table and report that a load changes."""
    marts = {name: VersionedTable(spark, f"{warehouse}/{name}") for name in MARTS.values()}
    reports = {name: report_table(spark, f"{warehouse}/reports", name) for name in MARTS}
    return {"raw_events": RawTable(spark, f"{warehouse}/raw_events"), **marts, **reports}


def current_versions(tables: dict[str, VersionedTable]) -> dict[str, int]:
    """The version that each table is at, to be given to :func:`roll_back` after a load that went wrong."""
    return {name: table.version().number for name, table in tables.items()}


def roll_back(tables: dict[str, VersionedTable], versions: dict[str, int]) -> None:
    """Bring all tables back to these versions. Days loaded since then count as not loaded.

    Each table changes in one step, and a table that is back already is left alone, so a run that failed can be repeated.
    """
    for name, table in tables.items():
        if table.version().parts != table.version(versions[name]).parts:
            table.roll_back(versions[name])


def load_and_publish(spark: SparkSession, source_dir: str, warehouse: str, start_day: str, end_day: str) -> None:
    """Load the missing days of a range, then rebuild the marts and reports from all days loaded so far."""
    export, raw = read_export(spark, source_dir), RawTable(spark, f"{warehouse}/raw_events")
    incremental_ingest(spark, export, read_shards(spark, source_dir), raw, start_day, end_day)
    build_marts(export, raw, warehouse)
    marts = {report: VersionedTable(spark, f"{warehouse}/{name}").read() for report, name in MARTS.items()}
    export_reports(marts, f"{warehouse}/reports", stored=True)


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows of which one side holds more copies: the columns of a raw event, ``change`` and ``copies``.

    Days with the same rows on both sides are found by one number each and not compared further.
    """
    days = changed_days(old, new, EVENT_COLUMNS)
    signed = [
        rows.where(F.col("event_date").isin(days)).select(*EVENT_COLUMNS, F.lit(sign).alias("sign"))
        for rows, sign in ((old, -1), (new, 1))
    ]
    counted = signed[0].unionByName(signed[1]).groupBy(*EVENT_COLUMNS).agg(F.sum("sign").alias("more")).where("more != 0")
    change = F.when(F.col("more") > 0, "added").otherwise("removed")
    return counted.select(*EVENT_COLUMNS, change.alias("change"), F.abs("more").cast("long").alias("copies"))


def apply_changes(raw: RawTable, changes: DataFrame, run_time: _dt.datetime | None = None) -> None:
    """Bring the raw table up to date with the result of :func:`row_changes`. Rows without a change keep their load time."""
    days = [row["event_date"] for row in changes.select("event_date").distinct().collect()]
    if not days:
        return
    digest = row_digest(EVENT_COLUMNS)
    held = raw.read().where(F.col("event_date").isin(days)).withColumn("_digest", digest)
    changed = changes.withColumn("_digest", digest)
    more = F.when(F.col("change") == "added", F.col("copies")).otherwise(-F.col("copies"))
    counted = (
        held.join(changed.select("_digest"), "_digest", "left_semi")
        .withColumn("_n", F.lit(1).cast("long"))
        .unionByName(changed.select(*EVENT_COLUMNS, "_digest", more.alias("_n"), load_time(run_time).alias("ingested_at")))
        .groupBy("_digest", *EVENT_COLUMNS)
        .agg(F.min("ingested_at").alias("ingested_at"), F.sum("_n").alias("_n"))
        .where("_n > 0")
    )
    copied = counted.select(*RAW_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("_n")))).select(*RAW_COLUMNS)
    kept = held.join(changed.select("_digest"), "_digest", "left_anti").select(*RAW_COLUMNS)
    raw.write_days(kept.unionByName(copied), days)


# ---------------------------------------------------------------- jobs


def erase_devices_job(
    spark: SparkSession, source_dir: str, device_ids: tuple[str, ...] = ("1803359247.1603929600",), warehouse: str | None = None
) -> DataFrame:
    """Load the default range, then erase the devices, by default a monitoring agent."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    export, raw = read_export(spark, source_dir), RawTable(spark, f"{warehouse}/raw_events")
    incremental_ingest(spark, export, read_shards(spark, source_dir), raw)
    devices = spark.createDataFrame([(device,) for device in device_ids], "user_pseudo_id string")
    return erase_devices(export, raw, devices, warehouse)


def roll_back_load_job(
    spark: SparkSession,
    source_dir: str,
    first: tuple[str, str] = (DEFAULT_START, "20210124"),
    second: tuple[str, str] = ("20210125", DEFAULT_END),
    warehouse: str | None = None,
) -> DataFrame:
    """Run two loads, undo the second, and report the rows of every table and report before, after and at the end."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    tables = warehouse_tables(spark, warehouse)
    counts = lambda: {name: table.read().count() for name, table in tables.items()}
    load_and_publish(spark, source_dir, warehouse, *first)
    versions, before = current_versions(tables), counts()
    load_and_publish(spark, source_dir, warehouse, *second)
    loaded = counts()
    roll_back(tables, versions)
    after = counts()
    return spark.createDataFrame(
        [(name, before[name], loaded[name], after[name]) for name in tables],
        "target string, rows_before long, rows_loaded long, rows_after long",
    )


def shard_changes_job(spark: SparkSession, source_dir: str, raw_path: str | None = None) -> DataFrame:
    """Changes between an earlier version of the export, loaded first, and the export as it is; the raw table takes them over.

    The earlier version lacks late events and the traffic source of purchases.
    """
    events = read_export(spark, source_dir).select(*flat_columns())
    bought = F.col("event_name") == "purchase"
    missing = {c: F.when(~bought, F.col(c)) for c in ("traffic_source", "traffic_medium")}
    on_time = format_day(local_day_of_micros("event_timestamp")) == F.col("event_date")
    earlier = events.where(on_time).withColumns(missing)
    raw = RawTable(spark, raw_path or fresh_dir(spark, "raw_events"))
    if not raw.version().parts:
        raw.replace_all(earlier.withColumn("ingested_at", load_time(None)))
    changes = VersionedTable(spark, f"{fresh_dir(spark, 'changes')}")
    changes.replace_all(row_changes(raw.read(), events))
    apply_changes(raw, changes.read())
    return changes.read()
