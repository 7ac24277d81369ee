"""Versioned tables, and the jobs that correct what was loaded."""

from __future__ import annotations

import datetime as dt

import pytest

import builders as b
from cartwheel.operators.flatten import flatten_events
from cartwheel.plans import corrections
from cartwheel.plans.ingest import incremental_ingest
from cartwheel.sources.raw import RawTable
from cartwheel.streaming.ingest import load_stream_and_batch

RUN = dt.datetime(2021, 2, 1, 6, tzinfo=dt.timezone.utc)
DAYS = ["20210101", "20210102", "20210103"]


def contents(table) -> list[str]:
    return sorted(map(str, table.read().collect()))


def ev(day, ts, user="u", **extra):
    return {"event_date": day, "event_timestamp": ts, "event_name": "page_view", "user_pseudo_id": user, **extra}


def failing(spark):
    """Rows of which the last can't be computed."""
    return spark.range(100).selectExpr("if(id = 99, raise_error('broken'), id) as id")


def test_a_writer_applies_its_change_to_what_another_has_written(spark, tmp_path):
    table = RawTable(spark, str(tmp_path / "t"))
    first, second = (flatten_events(b.export_rows(spark, [ev(day, 1)]), RUN) for day in DAYS[:2])
    load, found = table.store(second)
    table.write_days(first)

    def add(version):
        version.parts |= {day: [load] for day in found}

    table.change(add)
    assert sorted(r.event_date for r in table.read().collect()) == DAYS[:2]


def test_days_can_be_emptied_and_odd_names_are_kept(spark, tmp_path):
    raw = RawTable(spark, str(tmp_path / "raw"))
    raw.write_days(flatten_events(b.export_rows(spark, [ev("20210101", 1), ev("2021/01/02 x", 2)]), RUN))
    assert raw.read().count() == 2 and raw.days_present(["2021/01/02 x", "20210102"]) == {"2021/01/02 x"}
    raw.write_days(raw.read().limit(0), ["20210101"])
    assert [r.event_date for r in raw.read().collect()] == ["2021/01/02 x"]
    assert [r.event_date for r in raw.loaded_days().collect()] == ["2021/01/02 x"]


def test_micro_batches_are_added_once(spark, tmp_path):
    raw = RawTable(spark, str(tmp_path / "raw"))
    rows = flatten_events(b.export_rows(spark, [ev("20210101", 1)]), RUN)
    for stream, batch in (("a", 0), ("a", 0), ("a", 1), ("b", 0), ("a", 0)):
        raw.append_batch(rows, stream, batch)
    assert raw.read().count() == 3


def purchase_with_item(day, ts, user):
    return b.purchase(day, ts, user, 5.0, items=[b.item("i1", "Cap", "Hats", 5.0, 1, 5.0)])


def test_a_load_can_be_undone_and_repeated(spark, tmp_path):
    source, warehouse = str(tmp_path / "in"), str(tmp_path / "out")
    b.export_rows(spark, [purchase_with_item(d, i, f"u{i}") for i, d in enumerate(DAYS)]).write.parquet(f"{source}/event_export.parquet")
    b.shard_listing(spark, DAYS).write.parquet(f"{source}/export_shards.parquet")
    tables = corrections.warehouse_tables(spark, warehouse)
    corrections.load_and_publish(spark, source, warehouse, DAYS[0], DAYS[1])
    versions, before = corrections.current_versions(tables), {n: contents(t) for n, t in tables.items()}
    loaded = []
    for _ in range(2):
        corrections.load_and_publish(spark, source, warehouse, DAYS[2], DAYS[2])
        loaded.append({n: sorted(map(str, t.read().drop("ingested_at").collect())) for n, t in tables.items()})
        corrections.roll_back(tables, versions)
        assert {n: contents(t) for n, t in tables.items()} == before
    assert loaded[0] == loaded[1] and all(len(loaded[0][n]) != len(before[n]) for n in ("raw_events", "daily_metrics"))


def test_changes_lead_from_one_version_to_the_other(spark, tmp_path):
    old = [ev(DAYS[0], 1)] * 3 + [ev(DAYS[0], 2, None), ev(DAYS[1], 3), ev(DAYS[2], 4)]
    new = [ev(DAYS[0], 1)] * 2 + [ev(DAYS[0], 2, None), ev(DAYS[0], 9)] + [ev(DAYS[0], 9)] + [ev(DAYS[2], 4)]
    old, new = (flatten_events(b.export_rows(spark, rows), RUN) for rows in (old, new))
    short = lambda changes: sorted((r.event_date, r.event_timestamp, r.change, r.copies) for r in changes.collect())
    changes = corrections.row_changes(old, new).cache()
    assert short(changes) == [(DAYS[0], 1, "removed", 1), (DAYS[0], 9, "added", 2), (DAYS[1], 3, "removed", 1)]
    swap = {"added": "removed", "removed": "added"}
    assert short(corrections.row_changes(new, old)) == sorted((*r[:2], swap[r[2]], r[3]) for r in short(changes))
    raw = RawTable(spark, str(tmp_path / "raw"))
    raw.replace_all(old)
    corrections.apply_changes(raw, changes, RUN)
    assert contents(raw) == sorted(map(str, new.collect()))
    assert corrections.row_changes(raw.read(), new).count() == 0


def test_stream_and_batch_share_one_table(spark, tmp_path):
    source, work = str(tmp_path / "in"), str(tmp_path / "out")
    # The second row of the first day repeats the session key, made up for the test.
    rows = [ev(DAYS[0], 1), ev(DAYS[0], 2, event_params=b.params(ga_session_id=[1, 2])), ev(DAYS[2], 3), ev(DAYS[2], 3), ev("20210110", 4)]
    b.export_rows(spark, rows).repartition(3).write.parquet(f"{source}/event_export.parquet")
    b.shard_listing(spark, DAYS).write.parquet(f"{source}/export_shards.parquet")
    want = [(DAYS[0], "batch", False, 1), (DAYS[1], "batch", False, 0), (DAYS[2], "batch", True, 0)]
    want += [(DAYS[2], "stream", False, 2), ("20210110", "stream", False, 1)]
    for _ in range(2):
        report = load_stream_and_batch(spark, source, work, DAYS[2], DAYS[0], DAYS[2])
        assert sorted(map(tuple, report.collect())) == want
    assert RawTable(spark, f"{work}/raw_events").read().count() == 4
