"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table, or an empty frame with ``schema`` when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def upsert_days(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer replacing the day partitions present in each batch.

    Used with update-mode aggregations keyed by day: each batch carries the
    full current value of every changed day, so replaying a batch rewrites
    the same partitions with the same rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date")
            .parquet(path)
        )

    return write


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an available-now trigger; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


class KeyLedger:
    """Distinct keys a stream has seen, kept under its checkpoint folder.

    Stored partitioned by (event_date, batch_id). Each micro-batch reduces its
    rows to distinct keys with an ordinary aggregation (combined map-side, so
    a key repeated across a third of the rows still moves one row per task),
    anti-joins them against the keys of earlier batches on the same days
    (only those day partitions are read) and writes the new ones under its
    own batch id. Replaying a batch rewrites the same partitions with the
    same keys, so nothing is counted twice.
    """

    def __init__(self, path: str, key_schema: str):
        self.path = path.rstrip("/")
        self.key_schema = key_schema
        self.key_cols = [f.split()[0] for f in key_schema.split(",")]

    def _stored(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.path, f"{self.key_schema}, event_date string, batch_id long")

    def add_batch(self, keys: DataFrame, batch_id: int, days: list[str]) -> DataFrame:
        """Record this batch's new keys (with ``event_date``); returns them as stored."""
        spark = keys.sparkSession
        earlier = self._stored(spark).where(F.col("event_date").isin(days) & (F.col("batch_id") < batch_id))
        cols = ["event_date", *self.key_cols]
        new = keys.select(*cols).distinct().join(earlier.select(*cols), cols, "left_anti")
        (
            new.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date", "batch_id")
            .parquet(self.path)
        )
        return self._stored(spark).where(F.col("event_date").isin(days) & (F.col("batch_id") == batch_id))

    def day_counts(self, spark: SparkSession, days: list[str], name: str) -> DataFrame:
        """Distinct keys per day over all batches, for the given days."""
        return (
            self._stored(spark)
            .where(F.col("event_date").isin(days))
            .groupBy("event_date")
            .agg(F.count(F.lit(1)).alias(name))
        )


def batch_days(batch: DataFrame) -> list[str]:
    """The days present in a micro-batch (a short list)."""
    return [r[0] for r in batch.select("event_date").distinct().collect()]
