"""Publishing the marts as header-first CSV reports.

A report is rendered and numbered on the executors (see
:mod:`cartwheel.sources.reports`), stored once as numbered lines, then written
as CSV text from those stored lines, so the file and the line table agree.
Each publish makes a new version of the report. A failed one leaves the old
version as it was; :func:`report_text` names the folder of the current text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans.inputs import staged_from_source
from cartwheel.plans.marts import daily_metrics, top_products, weekly_metrics
from cartwheel.schemas import DAILY_COLUMNS, PRODUCT_COLUMNS, WEEKLY_COLUMNS
from cartwheel.session import shared_dir
from cartwheel.session import fresh_dir
from cartwheel.sources.export import read_export
from cartwheel.sources.reports import header_line, report_lines, write_report_text
from cartwheel.sources.versioned import WHOLE, VersionedTable

# Report names and the mart columns each one shows, in order.
REPORTS = {
    "Daily Metrics": DAILY_COLUMNS,
    "Weekly Metrics": WEEKLY_COLUMNS,
    "Top Products": PRODUCT_COLUMNS,
}


def report_folder(name: str) -> str:
    return name.lower().replace(" ", "_")


def report_table(spark: SparkSession, reports_dir: str, name: str) -> VersionedTable:
    """The numbered data lines of a report."""
    return VersionedTable(spark, f"{reports_dir.rstrip('/')}/{report_folder(name)}")


def report_text(spark: SparkSession, reports_dir: str, name: str) -> str:
    """Folder that holds the current CSV text of a report."""
    table = report_table(spark, reports_dir, name)
    (load,) = table.version().parts[WHOLE]
    return f"{table.path}/csv-{load}"


def publish_report(name: str, mart: DataFrame, reports_dir: str, stored: bool = False) -> DataFrame:
    """Write one report and return its numbered data lines (report, line_no, line).

    Unless the mart is already a ``stored`` table, it is checkpointed first so
    sorting, numbering and rendering all read the same rows once computed.
    """
    mart = mart.select(*REPORTS.get(name, mart.columns))
    if not stored:
        shared_dir(mart.sparkSession)
        mart = mart.checkpoint(eager=True)
    table = report_table(mart.sparkSession, reports_dir, name)
    load, _ = table.store(report_lines(mart).select(F.lit(name).alias("report"), "line_no", "line"))
    lines = mart.sparkSession.read.parquet(f"{table.path}/load={load}")
    write_report_text(lines, header_line(mart), f"{table.path}/csv-{load}")
    table.use(load)
    return lines


def export_reports(marts: dict[str, DataFrame], reports_dir: str, stored: bool = False) -> DataFrame:
    """Publish the three mart reports; one row per data line of each."""
    out = None
    for name, mart in marts.items():
        lines = publish_report(name, mart, reports_dir, stored)
        out = lines if out is None else out.unionByName(lines)
    return out


def export_reports_job(spark: SparkSession, source_dir: str, reports_dir: str | None = None) -> DataFrame:
    staged = staged_from_source(spark, source_dir)
    marts = {
        "Daily Metrics": daily_metrics(staged),
        "Weekly Metrics": weekly_metrics(staged),
        "Top Products": top_products(read_export(spark, source_dir)),
    }
    return export_reports(marts, reports_dir or fresh_dir(spark, "reports"))
