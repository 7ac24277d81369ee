"""Data-quality checks run after each build. Each check reports and never changes its input."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.staging import stage_events
from cartwheel.plans.ingest import DEFAULT_END, DEFAULT_START, incremental_ingest, spine
from cartwheel.plans.inputs import raw_from_export, staged_from_source
from cartwheel.plans.marts import daily_metrics, top_products, weekly_metrics
from cartwheel.plans.reports import export_reports
from cartwheel.session import fresh_dir, shared_dir
from cartwheel.sources.export import read_export, read_shards
from cartwheel.sources.raw import RawTable

LOG = logging.getLogger(__name__)


class QualityCheckFailed(RuntimeError):
    """A quality check found violations; the quality stage fails."""


def check_not_null(table: DataFrame) -> DataFrame:
    """NULL count of every column, in column order, from one pass over the table."""
    cols = table.columns
    counts = table.agg(*[F.count_if(F.col(c).isNull()).alias(f"_c{i}") for i, c in enumerate(cols)])
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"_c{i}").cast("long").alias("null_count"))
          for i, c in enumerate(cols)]
    )
    return counts.select(F.inline(entries)).withColumn("passed", F.col("null_count") == 0)


def check_unique(table: DataFrame, key: str = "event_date") -> DataFrame:
    """Key values (NULL included) held by more than one row."""
    return (
        table.groupBy(key)
        .agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_row_count(
    raw: DataFrame, start_day: str = DEFAULT_START, end_day: str = DEFAULT_END, min_rows: int = 1
) -> DataFrame:
    """Rows per day of the range in the raw table; a day passes with at least ``min_rows``."""
    days = spine(raw.sparkSession, start_day, end_day)
    counts = (
        raw.where(F.col("event_date").between(start_day, end_day))
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return days.join(counts, "event_date", "left").select(
        "event_date",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("row_count"),
        (F.coalesce(F.col("_n"), F.lit(0)) >= min_rows).alias("passed"),
    )


def assert_passed(name: str, result: DataFrame, mode: str = "passed") -> None:
    """Fail when a check reports a failing row ('passed' column) or any row ('empty')."""
    bad = result.where(~F.col("passed")) if mode == "passed" else result
    if bad.limit(1).count() > 0:
        raise QualityCheckFailed(f"quality check {name} failed")


def failed_subjects(
    mart: DataFrame, raw: DataFrame, start_day: str, end_day: str, min_rows: int, accepted: tuple[str, ...]
) -> dict[str, list[str]]:
    """Per check, the mart columns or days (YYYYMMDD) that fail it, without the ``accepted`` ones."""
    bad = {
        "not_null": check_not_null(mart).where("not passed").select("column_name"),
        "unique_days": check_unique(mart).select(F.date_format("event_date", "yyyyMMdd")),
        "row_count": check_row_count(raw, start_day, end_day, min_rows).where("not passed").select("event_date"),
    }
    # Columns and calendar days are few.
    return {name: sorted({str(row[0]) for row in rows.collect()} - set(accepted)) for name, rows in bad.items()}


def quality_gate(
    spark: SparkSession,
    source_dir: str,
    warehouse: str,
    start_day: str = DEFAULT_START,
    end_day: str = DEFAULT_END,
    min_rows: int = 1,
    accepted: tuple[str, ...] = (),
) -> DataFrame:
    """Load the range, build the marts, run every check, and publish the reports only if all pass.

    After a failure the earlier reports stay as they were, and the failed
    checks are logged as an error. One row per check.
    """
    export = read_export(spark, source_dir)
    table = RawTable(spark, f"{warehouse}/raw_events")
    incremental_ingest(spark, export, read_shards(spark, source_dir), table, start_day, end_day)
    staged = stage_events(table.read())
    shared_dir(spark)
    daily = daily_metrics(staged).checkpoint(eager=True)
    failed = failed_subjects(daily, table.read(), start_day, end_day, min_rows, accepted)
    published = not any(failed.values())
    if published:
        marts = {
            "Daily Metrics": daily,
            "Weekly Metrics": weekly_metrics(staged),
            "Top Products": top_products(export, start_day, end_day),
        }
        export_reports(marts, f"{warehouse}/reports")
    else:
        LOG.error("quality stage failed, reports are not published: %s", {k: v for k, v in failed.items() if v})
    return spark.createDataFrame(
        [(name, not subjects, subjects, published) for name, subjects in failed.items()],
        "check_name string, passed boolean, failed_subjects array<string>, reports_published boolean",
    )


def quality_gate_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return quality_gate(spark, source_dir, warehouse or fresh_dir(spark, "warehouse"))


def check_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_not_null(daily_metrics(staged_from_source(spark, source_dir)))


def check_unique_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_unique(daily_metrics(staged_from_source(spark, source_dir)), "event_date")


def check_row_count_job(spark: SparkSession, source_dir: str, min_rows: int = 1) -> DataFrame:
    return check_row_count(raw_from_export(read_export(spark, source_dir)), min_rows=min_rows)
