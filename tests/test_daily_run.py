"""The full daily run: stages, reruns and failure handling."""

from __future__ import annotations

import datetime as dt
import os

from builders import export_rows, purchase, shard_listing
from cartwheel.plans.daily_run import daily_run
from cartwheel.plans.reports import REPORTS, report_text
from cartwheel.schemas import REQUESTS_SCHEMA

RUN = dt.datetime(2021, 2, 1, 6, tzinfo=dt.timezone.utc)


def _source(spark, folder, days_listed):
    rows = [
        purchase("20201101", 1, "u1", revenue=10.0),
        purchase("20201102", 2, "u2", revenue=5.5),
        {"event_date": "20201102", "event_timestamp": 3, "event_name": "session_start", "user_pseudo_id": "u2"},
    ]
    export_rows(spark, rows).write.parquet(f"{folder}/event_export.parquet")
    shard_listing(spark, days_listed).write.parquet(f"{folder}/export_shards.parquet")
    spark.createDataFrame([], REQUESTS_SCHEMA).write.parquet(f"{folder}/load_requests.parquet")


def _all_days():
    start = dt.date(2020, 11, 1)
    return [(start + dt.timedelta(days=i)).strftime("%Y%m%d") for i in range(92)]


def _text(spark, reports):
    out = []
    for name in REPORTS:
        folder = report_text(spark, reports, name)
        for f in sorted(os.listdir(folder)):
            if f.startswith("part-"):
                with open(os.path.join(folder, f), encoding="utf-8") as fh:
                    out.append((name, fh.read()))
    return out


def test_failed_stage_stops_later_ones(spark, tmp_path):
    src, wh = str(tmp_path / "src"), str(tmp_path / "wh")
    _source(spark, src, _all_days()[:-1])
    result = daily_run(spark, src, wh, run_time=RUN)
    assert [(s[0], s[2], s[3]) for s in result] == [
        ("ingest", "failed", None),
        ("daily_metrics", "not_run", None),
        ("weekly_metrics", "not_run", None),
        ("top_products", "not_run", None),
        ("export", "not_run", None),
    ]
