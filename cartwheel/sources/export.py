"""The nested event export and the listing of its daily shard tables.

The export is read as one dataset with the shard day in ``event_date``; a
range of shards is a filter on that column, which Spark pushes into the scan
(partition pruning when the export is laid out in ``event_date=`` folders,
row-group skipping otherwise).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.schemas import EXPORT_SCHEMA, REQUESTS_SCHEMA, SHARDS_SCHEMA

EXPORT_TABLE = "event_export"
SHARDS_TABLE = "export_shards"
REQUESTS_TABLE = "load_requests"
OTHER_STREAMS_TABLE = "other_stream_export"
PRICES_TABLE = "product_prices"
# Daily shard tables are named events_ plus the YYYYMMDD day; intraday tables differ.
SHARD_NAME_PATTERN = r"^events_([0-9]{8})$"


def table_path(source_dir: str, table: str) -> str:
    """Location of one input table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_export(spark: SparkSession, source_dir: str, table: str = EXPORT_TABLE) -> DataFrame:
    """All shards of an export, read with the explicit export schema."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(table_path(source_dir, table))


def read_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The price list: what a product costs from a day on."""
    return spark.read.parquet(table_path(source_dir, PRICES_TABLE))


def read_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(SHARDS_SCHEMA).parquet(table_path(source_dir, SHARDS_TABLE))


def read_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(REQUESTS_SCHEMA).parquet(table_path(source_dir, REQUESTS_TABLE))


def shard_range(export: DataFrame, start_day: str | None, end_day: str | None) -> DataFrame:
    """Rows of the shards whose day suffix lies in [start_day, end_day]; None leaves that side open."""
    if start_day is not None:
        export = export.where(F.col("event_date") >= F.lit(start_day))
    if end_day is not None:
        export = export.where(F.col("event_date") <= F.lit(end_day))
    return export


def listed_shard_days(shards: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Days that have a daily shard table, with its creation and rewrite times.

    One row per day (the listing has one row per table). ``as_of`` keeps only
    tables created at or before that time.
    """
    day = F.regexp_extract("table_name", SHARD_NAME_PATTERN, 1)
    listed = shards.where(F.col("table_name").rlike(SHARD_NAME_PATTERN))
    if as_of is not None:
        listed = listed.where(F.col("created_at") <= as_of)
    return listed.select(
        day.alias("event_date"), "created_at", "last_modified_at"
    )


def export_day_counts(export: DataFrame) -> DataFrame:
    """Rows per shard day of the export (one row per day present)."""
    return export.groupBy("event_date").agg(F.count(F.lit(1)).alias("export_rows"))


class ShardNotListed(RuntimeError):
    """A requested day has no daily shard table."""


def read_day_shard(spark: SparkSession, source_dir: str, day: str) -> DataFrame:
    """One day's shard; a day without a listed shard table is an error."""
    listed = listed_shard_days(read_shards(spark, source_dir)).where(F.col("event_date") == F.lit(day))
    if listed.limit(1).count() == 0:
        raise ShardNotListed(f"no shard table for {day}")
    return read_export(spark, source_dir).where(F.col("event_date") == F.lit(day))


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A raw table, mart or report table stored as Parquet."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
