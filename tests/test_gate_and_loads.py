"""The quality gate, loads that set bad rows aside, and the effect of loading earlier days."""

from __future__ import annotations

import os

import builders as b
from cartwheel.plans.audits import backfill_impact, load_validated_events
from cartwheel.plans.quality import quality_gate
from cartwheel.sources.raw import RawTable


def _folder(tmp_path, spark, rows, days):
    source = str(tmp_path / "in")
    b.export_rows(spark, rows).write.parquet(f"{source}/event_export.parquet")
    b.shard_listing(spark, days).write.parquet(f"{source}/export_shards.parquet")
    return source


def _start(day, ts, user):
    return {"event_date": day, "event_timestamp": ts, "event_name": "session_start", "user_pseudo_id": user,
            "event_params": b.params(ga_session_id=ts)}


def test_gate_publishes_only_when_every_check_passes(spark, tmp_path):
    days = ["20201101", "20201102"]
    rows = [r for i, d in enumerate(days) for r in (b.purchase(d, i + 1, "u", 5.0), _start(d, i + 1, "u"))]
    source = _folder(tmp_path, spark, rows, [*days, "20201103"])
    warehouse = str(tmp_path / "out")
    got = quality_gate(spark, source, warehouse, "20201101", "20201103").collect()
    assert {r.check_name: r.failed_subjects for r in got} == {"not_null": [], "unique_days": [], "row_count": ["20201103"]}
    assert not any(r.reports_published for r in got) and not os.path.exists(f"{warehouse}/reports")
    got = quality_gate(spark, source, warehouse, "20201101", "20201103", accepted=("20201103",)).collect()
    assert all(r.passed and r.reports_published for r in got) and os.path.exists(f"{warehouse}/reports")


def test_a_day_whose_rows_became_unsound_is_emptied(spark, tmp_path):
    export, raw = b.export_rows(spark, [_start("20201101", 1, "u")]), RawTable(spark, str(tmp_path / "raw"))
    for listed, want in ((["20201101"], ("20201101", 1, 1, 0)), (["20201102"], ("20201101", 1, 0, 1))):
        found = load_validated_events(export, b.shard_listing(spark, listed), raw, str(tmp_path / "aside"))
        assert [tuple(r) for r in found.collect()] == [want]


def test_earlier_purchases_turn_new_buyers_into_returning_ones(spark):
    export = b.export_rows(spark, [b.purchase("20201030", 1, "u", 5.0), b.purchase("20201102", 2, "u", 5.0)])
    got = {(str(r.event_date), r.metric): (r.value_before, r.value_after) for r in backfill_impact(export).collect()}
    later = {k: v for k, v in got.items() if k[0] == "2020-11-02"}
    assert later == {("2020-11-02", "new_customers"): (1, 0), ("2020-11-02", "returning_customers"): (0, 1)}
    assert got["2020-10-30", "gross_revenue"] == (None, 5)
    assert backfill_impact(export, backfilled=("20201001", "20201002")).count() == 0
