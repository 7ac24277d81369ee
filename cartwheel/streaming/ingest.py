"""Streaming ingest into the raw table, and streaming removal of repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.keys import row_digest
from cartwheel.operators.flatten import flat_columns, repeated_session_key
from cartwheel.plans.ingest import DEFAULT_END, DEFAULT_START, day_list, incremental_ingest
from cartwheel.schemas import EXPORT_SCHEMA
from cartwheel.session import fresh_dir
from cartwheel.sources.export import read_export, read_shards
from cartwheel.sources.raw import RawTable
from cartwheel.sources.stream import read_export_stream
from cartwheel.sources.versioned import VersionedTable
from cartwheel.streaming.common import KeyLedger, batch_days, read_table, run_to_end

EXPORT_COLUMNS = [f.name for f in EXPORT_SCHEMA.fields]


def start_stream_ingest(
    stream: DataFrame, raw_path: str, quarantine_path: str, checkpoint_dir: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Append flattened rows to the raw table as they arrive, next to what batches load.

    Rows holding the session id parameter more than once cannot be flattened
    and go, unchanged, to a quarantine table instead of failing the stream.
    Both tables remember the last micro-batch of each checkpoint folder, so a
    restart neither loses nor repeats rows. ``ingested_at`` is the micro-batch time.
    """
    spark = stream.sparkSession
    raw, aside = RawTable(spark, raw_path), quarantine_table(spark, quarantine_path)
    bad = repeated_session_key()

    def write(batch: DataFrame, batch_id: int) -> None:
        aside.append_batch(batch.where(bad).select(*EXPORT_COLUMNS), checkpoint_dir, batch_id)
        good = batch.where(~bad).select(*flat_columns(unique_session_key=False), F.current_timestamp().alias("ingested_at"))
        raw.append_batch(good, checkpoint_dir, batch_id)

    return [
        stream.writeStream.queryName("stream_ingest")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    ]


def quarantine_table(spark: SparkSession, path: str) -> VersionedTable:
    """Export rows that could not be flattened."""
    return VersionedTable(spark, path, EXPORT_SCHEMA)


def load_stream_and_batch(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    live_from: str = "20210125",
    start_day: str = DEFAULT_START,
    end_day: str = DEFAULT_END,
) -> DataFrame:
    """Load live days from a stream and the range's earlier days in a batch, into one raw table.

    Returns (event_date, loader, skipped, rows_loaded): a row for every day of
    the batch range and for every day that streamed. Both loaders may run again, in any order.
    """
    raw, aside = RawTable(spark, f"{work_dir}/raw_events"), quarantine_table(spark, f"{work_dir}/batch_quarantine")
    live = read_export_stream(spark, source_dir).where(F.col("event_date") >= live_from)
    run_to_end(start_stream_ingest(live, raw.path, f"{work_dir}/stream_quarantine", f"{work_dir}/checkpoint"))

    days = day_list(start_day, end_day)
    older = [day for day in days if day < live_from]
    if older:
        export = read_export(spark, source_dir)
        incremental_ingest(spark, export.where(~repeated_session_key()), read_shards(spark, source_dir), raw, older[0], older[-1])
        aside.replace_all(export.where(F.col("event_date").between(older[0], older[-1]) & repeated_session_key()))

    loader = F.substring_index("load", "-", 1)
    counts = raw.read(with_load=True).groupBy("event_date", loader.alias("loader")).agg(F.count(F.lit(1)).alias("n"))
    batch_days = [(day, "batch", day >= live_from) for day in days]
    ranged = spark.createDataFrame(batch_days, "event_date string, loader string, skipped boolean")
    return counts.join(ranged, ["event_date", "loader"], "full").select(
        "event_date",
        "loader",
        F.coalesce("skipped", F.lit(False)).alias("skipped"),
        F.coalesce("n", F.lit(0)).cast("long").alias("rows_loaded"),
    )


def start_stream_dedup(stream: DataFrame, out_path: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Pass on the first copy of every distinct export row, whatever the arrival order.

    Rows are compared through a digest of all their columns. Each micro-batch
    drops its own copies with an ordinary aggregation (combined map-side, so
    a row repeated across much of the stream never lands whole on one task),
    then keeps only digests no earlier batch has seen, from a ledger of
    (day, digest) keys under the checkpoint folder. Output files are keyed by
    batch id, so a replayed batch rewrites the same files and a restart
    re-emits nothing.
    """
    ledger = KeyLedger(f"{checkpoint_dir}/seen_rows", "_digest string")

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("_digest", row_digest(EXPORT_COLUMNS)).dropDuplicates(["event_date", "_digest"]).persist()
        try:
            days = batch_days(keyed)
            if not days:
                return
            new = ledger.add_batch(keyed, batch_id, days)
            fresh = keyed.join(new.select("event_date", "_digest"), ["event_date", "_digest"], "left_semi")
            (
                fresh.select(*EXPORT_COLUMNS)
                .withColumn("batch_id", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("event_date", "batch_id")
                .parquet(out_path)
            )
        finally:
            keyed.unpersist()

    return (
        stream.writeStream.queryName("stream_dedup")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def deduplicated_events(spark: SparkSession, out_path: str) -> DataFrame:
    """The deduplicated export rows written by :func:`start_stream_dedup`."""
    stored = T.StructType([*EXPORT_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    return read_table(spark, out_path, stored).select(*EXPORT_COLUMNS)


def streaming_ingest_job(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream every export file in ``source_dir`` into a raw table and return the table."""
    work = work_dir or fresh_dir(spark, "stream_ingest")
    run_to_end(
        start_stream_ingest(read_export_stream(spark, source_dir), f"{work}/raw_events", f"{work}/quarantine", f"{work}/checkpoints")
    )
    return RawTable(spark, f"{work}/raw_events").read()


def load_stream_and_batch_job(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load the last week of January 2021 as a stream and all earlier days in a batch; stores the report as a table."""
    work = work_dir or fresh_dir(spark, "stream_and_batch")
    report = VersionedTable(spark, f"{work}/load_report")
    report.replace_all(load_stream_and_batch(spark, source_dir, work))
    return report.read()


def streaming_dedup_events_job(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or fresh_dir(spark, "stream_dedup")
    run_to_end([start_stream_dedup(read_export_stream(spark, source_dir), f"{work}/events", f"{work}/checkpoint")])
    return deduplicated_events(spark, f"{work}/events")
