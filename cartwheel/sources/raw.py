"""The flat raw event table, partitioned by ``event_date``, which batch and stream loads share.

It is a versioned table: a load that fails adds nothing, and a repeated one
replaces its days as a whole. Devices whose events were erased are listed in
the table, and no later load brings them back. The same holds for days past
their retention date.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.schemas import RAW_COLUMNS, RAW_SCHEMA
from cartwheel.sources.versioned import NULL_PART, Version, VersionedTable, new_name

ERASED = "erased_devices"
KEPT_FROM = "kept_from"


class RawTable(VersionedTable):
    """A day-partitioned raw event table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, RAW_SCHEMA, "event_date")

    def days_present(self, days: Iterable[str]) -> set[str]:
        """Which of ``days`` hold at least one row or have expired; the rows aren't read."""
        version = self.version()
        kept_from = version.notes.get(KEPT_FROM, "")
        return {day for day in days if day in version.parts or day < kept_from}

    def loaded_days(self) -> DataFrame:
        """Distinct days that hold at least one row."""
        days = [(None if day == NULL_PART else day,) for day in sorted(self.version().parts)]
        return self.spark.createDataFrame(days, "event_date string")

    def erased_devices(self) -> DataFrame | None:
        """Ids (user_pseudo_id) of all devices erased so far."""
        lists = self.version().notes.get(ERASED, [])
        return self.spark.read.parquet(*(f"{self.path}/{name}" for name in lists)).distinct() if lists else None

    def store(self, rows: DataFrame, loader: str = "batch") -> tuple[str, list[str]]:
        erased = self.erased_devices()
        if erased is not None:
            rows = rows.join(erased, "user_pseudo_id", "left_anti")
        if kept_from := self.version().notes.get(KEPT_FROM):
            rows = rows.where(F.col("event_date").isNull() | (F.col("event_date") >= kept_from))
        return super().store(rows.select(*RAW_COLUMNS), loader)

    def write_days(self, rows: DataFrame, days: Iterable[str] = ()) -> str:
        """Replace the days present in ``rows``, and ``days`` even if they are left without rows."""
        return self.replace_parts(rows, days)

    def _without(self, devices: DataFrame, parts: dict[str, list[str]]) -> tuple[dict, dict[str, int]]:
        """Write those partitions again that hold events of the devices, without them.

        Returns, for each day concerned, the loads to take out and the new one
        to put in their place, if rows are left; and the number of rows removed per day.
        """
        rows = self._rows(parts, with_load=True)
        hit = rows.join(devices, "user_pseudo_id", "left_semi").groupBy("event_date", "load").agg(F.count(F.lit(1)).alias("n"))
        old: dict[str, list[str]] = {}
        removed: dict[str, int] = {}
        # One row per day partition of a load.
        for day, load, n in hit.collect():
            day = NULL_PART if day is None else day
            old.setdefault(day, []).append(load)
            removed[day] = removed.get(day, 0) + n
        if not old:
            return {}, {}
        load, found = super().store(self._rows(old).join(devices, "user_pseudo_id", "left_anti").select(*RAW_COLUMNS), "erase")
        return {day: (loads, [load] if day in found else []) for day, loads in old.items()}, removed

    def erase(self, devices: DataFrame) -> DataFrame:
        """Remove all events of the devices (user_pseudo_id), now and from all later loads.

        One version brings both the changed partitions and the longer list of
        erased devices. Returns (event_date, rows_before, rows_removed,
        rows_left) for each day that lost rows. Earlier versions still hold the
        events until the folders that :meth:`unused_folders` lists are removed.
        """
        name = new_name("devices")
        devices.select("user_pseudo_id").where("user_pseudo_id is not null").distinct().write.parquet(f"{self.path}/{name}")
        listed = self.spark.read.parquet(f"{self.path}/{name}")
        parts = self.version().parts
        swaps, removed = self._without(listed, parts)

        def erase(version: Version) -> None:
            version.notes[ERASED] = [*version.notes.get(ERASED, []), name]
            _swap(version.parts, swaps)

        self.change(erase)
        days = self._rows({day: parts[day] for day in removed}).groupBy("event_date").agg(F.count(F.lit(1)).alias("n")).collect()
        rows = [(day, n, removed[NULL_PART if day is None else day]) for day, n in days]
        return self.spark.createDataFrame(
            [(day, n, gone, n - gone) for day, n, gone in rows],
            "event_date string, rows_before long, rows_removed long, rows_left long",
        )

    def expire(self, keep_from: str) -> DataFrame:
        """Remove all days (YYYYMMDD) before ``keep_from``, now and from all later loads.

        Rows without a day stay. Returns (event_date, rows_removed) for each
        day removed. Earlier versions still hold the events until the folders
        that :meth:`unused_folders` lists are removed.
        """
        old = {day: loads for day, loads in self.version().parts.items() if _expired(day, keep_from)}

        def expire(version: Version) -> None:
            version.notes[KEPT_FROM] = max(keep_from, version.notes.get(KEPT_FROM, ""))
            version.parts = {day: loads for day, loads in version.parts.items() if not _expired(day, keep_from)}

        self.change(expire)
        return self._rows(old).groupBy("event_date").agg(F.count(F.lit(1)).alias("rows_removed"))

    def roll_back(self, number: int) -> int:
        """Make the table what it was in an earlier version, but for devices erased and days expired since."""
        parts, erased = self.version(number).parts, self.erased_devices()
        kept_from = self.version().notes.get(KEPT_FROM, "")
        parts = {day: loads for day, loads in parts.items() if not _expired(day, kept_from)}
        if erased is not None:
            swaps, _ = self._without(erased, parts)
            _swap(parts, swaps)

        def restore(version: Version) -> None:
            version.parts = parts

        return self.change(restore)


def _expired(day: str, kept_from: str) -> bool:
    return day != NULL_PART and day < kept_from


def _swap(parts: dict[str, list[str]], swaps: dict[str, tuple[list[str], list[str]]]) -> None:
    """Put other loads in place of some; a day left without any goes."""
    for day, (old, new) in swaps.items():
        left = [load for load in parts.pop(day, []) if load not in old] + new
        if left:
            parts[day] = left
