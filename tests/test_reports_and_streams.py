"""CSV reports and streaming jobs."""

from __future__ import annotations

import datetime as dt
import os

from builders import export_rows, params
from cartwheel.operators.flatten import flatten_events
from cartwheel.plans.reports import publish_report, report_text
from cartwheel.schemas import EXPORT_SCHEMA
from cartwheel.sources.raw import RawTable
from cartwheel.sources.stream import read_export_stream
from cartwheel.streaming.alerts import alerted_pairs, start_heavy_user_alerts
from cartwheel.streaming.common import run_to_end
from cartwheel.streaming.ingest import deduplicated_events, start_stream_dedup, start_stream_ingest
from cartwheel.streaming.rollups import daily_revenue_table, start_daily_revenue


def csv_text(folder: str) -> list[str]:
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    lines: list[str] = []
    for p in parts:
        with open(os.path.join(folder, p), encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_report_rendering_and_replacement(spark, tmp_path):
    mart = spark.createDataFrame(
        [
            (dt.date(2021, 1, 1), 15.0, 2, None, "plain"),
            (dt.date(2020, 12, 27), 10.0, 1, 12345678.9, 'has "quotes", comma'),
            (dt.date(2020, 12, 28), 80.0, 2, 0.5, "line\nbreak"),
        ],
        "day date, gross double, orders long, avg double, note string",
    )
    lines = publish_report("Custom", mart, str(tmp_path))
    assert [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()] == [
        (1, '2020-12-27,10.00,1,12345678.90,"has ""quotes"", comma"'),
        (2, '2020-12-28,80.00,2,0.50,"line\nbreak"'),
        (3, "2021-01-01,15.00,2,,plain"),
    ]
    text = csv_text(report_text(spark, str(tmp_path), "Custom"))
    assert text[0] == "day,gross,orders,avg,note"
    assert text[1].startswith("2020-12-27,10.00")
    publish_report("Custom", mart.limit(1), str(tmp_path))
    assert len(csv_text(report_text(spark, str(tmp_path), "Custom"))) == 2


def _write_batch(spark, rows, folder, name):
    export_rows(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp_{name}")
    part = [f for f in os.listdir(f"{folder}/_tmp_{name}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/_tmp_{name}/{part}", f"{folder}/event_export_{name}.parquet")


def ev(day, ts, user="u1", name="page_view", **extra):
    return {"event_date": day, "event_timestamp": ts, "event_name": name, "user_pseudo_id": user, **extra}


def test_stream_ingest_resumes_exactly_once(spark, tmp_path):
    land = tmp_path / "landing"
    land.mkdir()
    first = [ev("20201201", 1), ev("20201201", 1), ev("20201202", 2, event_params=params(ga_session_id=5))]
    # A row whose session id key repeats cannot be flattened and is quarantined.
    second = [ev("20201202", 3), ev("20201203", 4, event_params=params(ga_session_id=[1, 2]))]
    out = tmp_path / "out"
    _write_batch(spark, first, str(land), "a")
    run_to_end(start_stream_ingest(read_export_stream(spark, str(land)), f"{out}/raw", f"{out}/q", f"{out}/cp"))
    _write_batch(spark, second, str(land), "b")
    run_to_end(start_stream_ingest(read_export_stream(spark, str(land)), f"{out}/raw", f"{out}/q", f"{out}/cp"))
    run_to_end(start_stream_ingest(read_export_stream(spark, str(land)), f"{out}/raw", f"{out}/q", f"{out}/cp"))
    raw = RawTable(spark, f"{out}/raw").read()
    assert sorted((r.event_date, r.event_timestamp, r.session_id) for r in raw.collect()) == [
        ("20201201", 1, None), ("20201201", 1, None), ("20201202", 2, 5), ("20201202", 3, None),
    ]
    assert spark.read.schema(EXPORT_SCHEMA).parquet(f"{out}/q").count() == 1
    batch = flatten_events(export_rows(spark, first + second[:1]))
    assert raw.drop("ingested_at").exceptAll(batch.drop("ingested_at").select(*raw.drop("ingested_at").columns)).count() == 0


def test_stream_dedup_and_running_revenue_across_restart(spark, tmp_path):
    land = tmp_path / "landing"
    land.mkdir()
    p1 = ev("20201201", 10, name="purchase", ecommerce=("T1", 1.005, None, None, None))
    p2 = ev("20201201", 20, user=None, name="purchase", ecommerce=("T2", 2.0, 0.5, None, None))
    _write_batch(spark, [p1, p1], str(land), "a")
    out = tmp_path / "out"
    run_to_end([start_stream_dedup(read_export_stream(spark, str(land)), f"{out}/dedup", f"{out}/cp_dedup")])
    run_to_end(start_daily_revenue(read_export_stream(spark, str(land)), f"{out}/rev", f"{out}/cp_rev"))
    _write_batch(spark, [p1, p2], str(land), "b")
    run_to_end([start_stream_dedup(read_export_stream(spark, str(land)), f"{out}/dedup", f"{out}/cp_dedup")])
    run_to_end(start_daily_revenue(read_export_stream(spark, str(land)), f"{out}/rev", f"{out}/cp_rev"))
    assert deduplicated_events(spark, f"{out}/dedup").count() == 2
    assert [tuple(r) for r in daily_revenue_table(spark, f"{out}/rev").collect()] == [("20201201", 5.02, 0.5, 1, 4)]


def test_heavy_user_alert_once(spark, tmp_path):
    land = tmp_path / "landing"
    land.mkdir()
    out = tmp_path / "out"
    _write_batch(spark, [ev("20201201", t) for t in range(3)] + [ev("20201201", 9, user="u2")], str(land), "a")
    run_to_end([start_heavy_user_alerts(read_export_stream(spark, str(land)), f"{out}/t", f"{out}/cp", threshold=3)])
    _write_batch(spark, [ev("20201201", t) for t in range(3, 5)], str(land), "b")
    run_to_end([start_heavy_user_alerts(read_export_stream(spark, str(land)), f"{out}/t", f"{out}/cp", threshold=3)])
    assert [tuple(r) for r in alerted_pairs(spark, f"{out}/t").collect()] == [("u1", "20201201", 5)]
    assert spark.read.parquet(f"{out}/t/alerts").count() == 1


def test_stream_reads_an_export_of_part_files(spark, tmp_path):
    export_rows(spark, [ev("20201201", t) for t in range(10)]).repartition(3).write.parquet(f"{tmp_path}/event_export.parquet")
    out = f"{tmp_path}/out"
    run_to_end(start_stream_ingest(read_export_stream(spark, str(tmp_path)), f"{out}/raw", f"{out}/q", f"{out}/cp"))
    assert RawTable(spark, f"{out}/raw").read().count() == 10
