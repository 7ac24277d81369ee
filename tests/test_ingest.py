"""Incremental ingest, rebuild, dry-run planning, request replay and reload of changed days."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import export_rows, params, shard_listing
from cartwheel.plans.ingest import (
    ShardMissingError,
    incremental_ingest,
    ingest_plan,
    ingest_previous_day,
    load_log,
    rebuild_raw_events,
    reload_changed_days,
    replay_decisions,
    replay_summary,
)
from cartwheel.operators.flatten import flatten_events
from cartwheel.schemas import REQUESTS_SCHEMA, SHARDS_SCHEMA
from cartwheel.sources.raw import RawTable

RUN = dt.datetime(2021, 2, 1, 6, tzinfo=dt.timezone.utc)
UTC = dt.timezone.utc


def ev(day: str, ts: int, user="u1", **extra) -> dict:
    return {"event_date": day, "event_timestamp": ts, "event_name": "page_view", "user_pseudo_id": user, **extra}


@pytest.fixture()
def source(spark):
    rows = [ev("20201230", 1), ev("20201230", 2)] + [ev("20201231", t) for t in (3, 4, 5)] + [ev("20210101", 6)]
    shards = shard_listing(spark, ["20201230", "20201231", "20210101", "20210102"])
    return export_rows(spark, rows), shards


def test_incremental_ingest_steps(spark, tmp_path, source):
    export, shards = source
    raw = RawTable(spark, str(tmp_path / "raw"))

    def run(start, end, exp=export):
        r = incremental_ingest(spark, exp, shards, raw, start, end, RUN)
        return len(r.days_loaded), len(r.days_skipped), raw.read().count()

    assert run("20201230", "20201231") == (2, 0, 5)
    again = incremental_ingest(spark, export, shards, raw, "20201230", "20201231", RUN)
    assert [tuple(r) for r in again.summary(spark).collect()] == [(2, 0, 2, 0)]
    assert run("20201230", "20210101") == (1, 2, 6)
    late = export.unionByName(export_rows(spark, [ev("20201231", 99)]))
    assert run("20201230", "20210101", late) == (0, 3, 6)
    assert run("20210102", "20210102") == (1, 0, 6)
    assert run("20210102", "20210102") == (1, 0, 6)
    assert run("20210101", "20201230") == (0, 0, 6)
    with pytest.raises(ShardMissingError):
        run("20210102", "20210103")
    assert raw.read().count() == 6
    assert {r.ingested_at.replace(tzinfo=None) for r in raw.read().collect()} == {RUN.replace(tzinfo=None)}


def test_missing_shard_fails_before_any_write(spark, tmp_path, source):
    export, shards = source
    raw = RawTable(spark, str(tmp_path / "raw"))
    with pytest.raises(ShardMissingError):
        incremental_ingest(spark, export, shards, raw, "20201230", "20210103", RUN)
    assert raw.read().count() == 0


def test_repeated_session_key_writes_nothing(spark, tmp_path, source):
    export, shards = source
    # A row with a deliberately repeated session key, made up for the test.
    bad = export.unionByName(export_rows(spark, [ev("20201231", 7, event_params=params(ga_session_id=[1, 2]))]))
    raw = RawTable(spark, str(tmp_path / "raw"))
    with pytest.raises(Exception):
        incremental_ingest(spark, bad, shards, raw, "20201230", "20201231", RUN)
    assert raw.read().count() == 0


def test_previous_day_and_rebuild(spark, tmp_path, source):
    export, shards = source
    raw = RawTable(spark, str(tmp_path / "raw"))
    r = ingest_previous_day(spark, export, shards, raw, dt.date(2021, 1, 1), RUN)
    assert r.days_loaded == ["20201231"] and r.rows_written == 3
    again = ingest_previous_day(spark, export, shards, raw, dt.date(2021, 1, 1), RUN)
    assert again.days_skipped == ["20201231"] and raw.read().count() == 3
    unlisted = export.unionByName(export_rows(spark, [ev("20210105", 8)]))
    rebuild_raw_events(unlisted, shards, raw, RUN)
    assert sorted(r.event_date for r in raw.read().collect()) == ["20201230"] * 2 + ["20201231"] * 3 + ["20210101"]


def test_failed_rebuild_keeps_the_old_table(spark, tmp_path, source):
    export, shards = source
    raw = RawTable(spark, str(tmp_path / "raw"))
    rebuild_raw_events(export, shards, raw, RUN)
    before = sorted(map(str, raw.read().collect()))
    # A row with a deliberately repeated session key, made up for the test.
    bad = export.unionByName(export_rows(spark, [ev("20201231", 7, event_params=params(ga_session_id=[1, 2]))]))
    with pytest.raises(Exception, match="session"):
        rebuild_raw_events(bad, shards, raw, RUN)
    assert before and sorted(map(str, raw.read().collect())) == before


def test_ingest_plan(spark, source):
    export, shards = source
    plan = ingest_plan(spark, export, shards, "20201230", "20210103", "20201230", "20201231")
    got = sorted(tuple(r) for r in plan.collect())
    assert got == [
        ("20201230", True, 2, True, "skip"),
        ("20201231", True, 3, True, "skip"),
        ("20210101", True, 1, False, "load"),
        ("20210102", True, 0, False, "load"),
        ("20210103", False, 0, False, "missing_shard"),
    ]


def test_replay_and_reload(spark, tmp_path, source):
    export, _ = source
    def t(d, h):
        return dt.datetime(2021, 1, d, h, tzinfo=UTC)

    shards = spark.createDataFrame(
        [
            ("events_20201230", t(1, 1), t(1, 1)),
            ("events_20201231", t(2, 1), t(5, 1)),
            ("events_20210101", t(3, 1), t(3, 1)),
            ("events_20210102", t(4, 1), t(4, 1)),
            ("events_intraday_20210103", t(4, 2), t(4, 2)),
        ],
        SHARDS_SCHEMA,
    )
    requests = spark.createDataFrame(
        [
            (1, t(1, 12), "20201230", "20201231", "manual"),
            (2, t(2, 12), "20201230", "20201231", "retry"),
            (3, t(3, 12), "20210102", "20210101", "manual"),
            (4, t(4, 12), "20210101", "20210102", "schedule"),
            (5, t(6, 12), "20210102", "20210103", "schedule"),
            (6, t(6, 13), "20201230", "20210102", "backfill"),
        ],
        REQUESTS_SCHEMA,
    )
    decisions = replay_decisions(export, shards, requests)
    summary = sorted(tuple(r) for r in replay_summary(requests, decisions).collect())
    assert summary == [
        (1, "failed", 2, 0, 0, 0, 0),
        (2, "ok", 2, 2, 0, 5, 5),
        (3, "ok", 0, 0, 0, 0, 5),
        (4, "ok", 2, 2, 0, 1, 6),
        (5, "failed", 2, 0, 0, 0, 6),
        (6, "ok", 4, 1, 3, 0, 6),
    ]
    log = load_log(decisions)
    raw = RawTable(spark, str(tmp_path / "raw"))
    raw.write_days(flatten_events(export, RUN))
    stale = sorted(tuple(r)[:2] for r in reload_changed_days(export, shards, log, raw, RUN).collect())
    assert stale == [("20201231", 2)]
    assert raw.read().count() == 6
