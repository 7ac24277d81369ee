"""Properties of the marts and the ingest on random small inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import export_rows, raw_rows, shard_listing
from cartwheel.operators.staging import stage_events
from cartwheel.plans.ingest import incremental_ingest
from cartwheel.plans.marts import daily_metrics, weekly_metrics
from cartwheel.sources.raw import RawTable

RUN = dt.datetime(2021, 2, 1, 6, tzinfo=dt.timezone.utc)
DAYS = ["20201228", "20201229", "20201231", "20210101", "20210104"]

event = st.fixed_dictionaries(
    {
        "event_date": st.sampled_from(DAYS),
        "event_timestamp": st.integers(1, 40),
        "event_name": st.sampled_from(["purchase", "session_start", "page_view", "Purchase"]),
        "user_pseudo_id": st.sampled_from(["a", "b", "c", None]),
        "session_id": st.sampled_from([1, 2, None]),
        "purchase_revenue": st.sampled_from([None, 0.0, 1.005, 2.5, 10.125]),
        "refund_value": st.sampled_from([None, 0.0, 0.5]),
    }
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(event, min_size=1, max_size=25))
def test_customer_counts_are_consistent(spark, rows):
    staged = stage_events(raw_rows(spark, rows))
    daily = daily_metrics(staged).collect()
    for r in daily:
        if r.new_customers is not None:
            assert r.new_customers + r.returning_customers == r.unique_customers
        else:
            assert r.unique_customers == 0
    buyers = {x["user_pseudo_id"] for x in rows if x["event_name"] == "purchase" and x["user_pseudo_id"]}
    assert sum(r.new_customers or 0 for r in daily) == len(buyers)
    weekly = weekly_metrics(staged).collect()
    firsts = {}
    for r in weekly:
        if r.unique_customers is not None:
            assert r.new_customers + r.returning_customers == r.unique_customers
            firsts[r.week_start_date] = r.new_customers
    assert sum(firsts.values()) == len(buyers)


@SETTINGS
@given(st.lists(event, min_size=1, max_size=25), st.integers(1, 5))
def test_input_order_and_partitioning_do_not_matter(spark, rows, parts):
    a = sorted(tuple(r) for r in daily_metrics(stage_events(raw_rows(spark, rows))).collect())
    shuffled = raw_rows(spark, list(reversed(rows))).repartition(parts)
    b = sorted(tuple(r) for r in daily_metrics(stage_events(shuffled)).collect())
    assert a == b


def test_ingest_in_pieces_equals_one_load_and_twice_equals_once(spark, tmp_path):
    rows = [
        {"event_date": d, "event_timestamp": i, "event_name": "page_view", "user_pseudo_id": f"u{i % 3}"}
        for i, d in enumerate(DAYS * 3)
    ]
    export = export_rows(spark, rows)
    shards = shard_listing(spark, [f"{d:%Y%m%d}" for d in (dt.date(2020, 12, 28) + dt.timedelta(days=k) for k in range(8))])
    whole = RawTable(spark, str(tmp_path / "whole"))
    incremental_ingest(spark, export, shards, whole, "20201228", "20210104", RUN)
    pieces = RawTable(spark, str(tmp_path / "pieces"))
    for a, b in (("20201228", "20201230"), ("20201231", "20210101"), ("20201228", "20210104")):
        incremental_ingest(spark, export, shards, pieces, a, b, RUN)
    incremental_ingest(spark, export, shards, pieces, "20201228", "20210104", RUN)
    key = F.struct("event_date", "event_timestamp")
    assert sorted(r[0] for r in whole.read().select(key).collect()) == sorted(r[0] for r in pieces.read().select(key).collect())
    assert whole.read().count() == len(rows)
