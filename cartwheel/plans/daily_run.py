"""One full daily run: ingest, staging, marts, reports; stops at the first failed stage.

Tables live under one warehouse folder: the day-partitioned raw table, the
three mart tables and the reports, each replaced as a whole on every run.
Running it twice loads nothing new the second time and rebuilds identical
marts and reports.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators.staging import stage_events
from cartwheel.plans.ingest import DEFAULT_END, DEFAULT_START, incremental_ingest
from cartwheel.plans.inputs import publish_staging
from cartwheel.plans.marts import daily_metrics, sorted_mart, top_products, weekly_metrics
from cartwheel.plans.reports import export_reports
from cartwheel.session import fresh_dir
from cartwheel.sources.export import read_export, read_shards
from cartwheel.sources.raw import RawTable
from cartwheel.sources.versioned import VersionedTable

LOG = logging.getLogger(__name__)

STAGES = ["ingest", "daily_metrics", "weekly_metrics", "top_products", "export"]


def write_table(df: DataFrame, path: str) -> int:
    """Replace a table in full and return its row count. A failed write leaves the old table."""
    table = VersionedTable(df.sparkSession, path)
    return table.load_rows(table.replace_all(df))


def daily_run(
    spark: SparkSession,
    source_dir: str,
    warehouse: str,
    start_day: str = DEFAULT_START,
    end_day: str = DEFAULT_END,
    run_time: _dt.datetime | None = None,
) -> list[tuple[str, int, str, int | None]]:
    """Run every stage in order; returns (stage, stage_no, status, rows_written) per stage."""
    export = read_export(spark, source_dir)
    raw = RawTable(spark, f"{warehouse}/raw_events")
    tables = {name: f"{warehouse}/{name}" for name in STAGES[1:4]}

    def ingest() -> int:
        result = incremental_ingest(spark, export, read_shards(spark, source_dir), raw, start_day, end_day, run_time)
        publish_staging(stage_events(raw.read()))
        return result.rows_written

    def mart(name: str, build: Callable[[], DataFrame]) -> Callable[[], int]:
        return lambda: write_table(sorted_mart(name, build()), tables[name])

    def publish() -> int:
        marts = {
            "Daily Metrics": VersionedTable(spark, tables["daily_metrics"]).read(),
            "Weekly Metrics": VersionedTable(spark, tables["weekly_metrics"]).read(),
            "Top Products": VersionedTable(spark, tables["top_products"]).read(),
        }
        return export_reports(marts, f"{warehouse}/reports", stored=True).count()

    steps = [
        ingest,
        mart("daily_metrics", lambda: daily_metrics(spark.table("stg_events"))),
        mart("weekly_metrics", lambda: weekly_metrics(spark.table("stg_events"))),
        mart("top_products", lambda: top_products(export, start_day, end_day)),
        publish,
    ]
    results: list[tuple[str, int, str, int | None]] = []
    failed = False
    for no, (stage, step) in enumerate(zip(STAGES, steps), start=1):
        if failed:
            results.append((stage, no, "not_run", None))
            continue
        try:
            results.append((stage, no, "ok", int(step())))
        except Exception:
            LOG.exception("stage %s failed; later stages are not run", stage)
            failed = True
            results.append((stage, no, "failed", None))
    return results


def end_to_end_run_job(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, run_time: _dt.datetime | None = None
) -> DataFrame:
    """Run the daily job against ``warehouse`` (a new folder by default) and report its stages."""
    results = daily_run(spark, source_dir, warehouse or fresh_dir(spark, "warehouse"), run_time=run_time)
    return spark.createDataFrame(results, "stage string, stage_no int, status string, rows_written long")
