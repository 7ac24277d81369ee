"""The export as a stream of files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.schemas import EXPORT_SCHEMA

EXPORT_FILES = "event_export*.parquet"


def read_export_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str = EXPORT_FILES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Export files arriving in ``folder``, read with the explicit schema.

    ``file_pattern`` names single files and folders of part files alike.
    """
    reader = spark.readStream.schema(EXPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{file_pattern}")
