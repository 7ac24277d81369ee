"""Distributed helpers against brute-force Python on small built rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from builders import export_rows, params
from cartwheel.operators import ranking
from cartwheel.operators.graph import connected_components
from cartwheel.operators.trailing import trailing_distinct
from cartwheel.plans.sessions import page_transitions, session_paths
from cartwheel.operators.staging import stage_events
from cartwheel.operators.flatten import flatten_events


def brute_rank(values, descending=True):
    present = [v for v in values if v is not None]
    out = []
    for v in values:
        if v is None:
            out.append(len(present) + 1)
        else:
            out.append(1 + sum(1 for w in present if (w > v if descending else w < v)))
    return out


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_rank_by_matches_brute_force(spark, set_conf, adaptive):
    # Without adaptive execution the rows stay spread over all shuffle partitions.
    set_conf("spark.sql.adaptive.enabled", adaptive)
    rnd = random.Random(3)
    groups = ["a", "b", None]
    rows = [(i, rnd.choice(groups), rnd.choice([None, 1.5, 2.0, 2.0, 3.25, 7.0, float(rnd.randint(0, 30))])) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    got = {r.id: r.rk for r in ranking.rank_by(df, "v", "rk", descending=True).collect()}
    want = dict(zip([r[0] for r in rows], brute_rank([r[2] for r in rows])))
    assert got == want
    got_g = {r.id: r.rk for r in ranking.rank_by(df, "v", "rk", descending=False, groups=["g"]).collect()}
    for g in groups:
        members = [r for r in rows if r[1] == g]
        want_g = dict(zip([r[0] for r in members], brute_rank([r[2] for r in members], descending=False)))
        assert {k: got_g[k] for k in want_g} == want_g


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_nearest_rank_percentiles(spark, set_conf, adaptive):
    # Without adaptive execution the rows stay spread over all shuffle partitions.
    set_conf("spark.sql.adaptive.enabled", adaptive)
    rnd = random.Random(5)
    rows = [(rnd.choice(["w1", "w2", "w3"]), float(rnd.randint(0, 50))) for _ in range(500)] + [("w4", 9.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.p50, r.p90, r.p99) for r in ranking.nearest_rank_percentiles(df, ["g"], "v", [50, 90, 99]).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        want = tuple(vals[max(1, math.ceil(p * n / 100)) - 1] for p in (50, 90, 99))
        assert got[g] == (n, *want)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_sequence_numbers_follow_sort(spark, set_conf, adaptive):
    # Without adaptive execution the rows stay spread over all shuffle partitions.
    set_conf("spark.sql.adaptive.enabled", adaptive)
    df = spark.createDataFrame([(i % 7, f"k{i:03d}") for i in range(100)], "a long, b string")
    got = [r.b for r in ranking.sequence_numbers(df, [F.col("a"), F.col("b")], "n").orderBy("n").collect()]
    assert got == [b for _, b in sorted((i % 7, f"k{i:03d}") for i in range(100))]


def test_ranks_and_percentiles_with_many_shuffle_partitions(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", "2000")
    df = spark.range(3000).select((F.col("id") % 1500).alias("v"))
    assert ranking.rank_by(df, "v", "rk", descending=False).where("rk != 2 * v + 1").count() == 0
    (row,) = ranking.nearest_rank_percentiles(df, [], "v", [50]).collect()
    assert (row.n, row.p50) == (3000, 749)


def test_trailing_distinct_matches_brute_force(spark):
    rnd = random.Random(11)
    start = dt.date(2021, 1, 1)
    pairs = [(f"u{rnd.randint(0, 9)}", start + dt.timedelta(days=rnd.randint(0, 40))) for _ in range(120)]
    df = spark.createDataFrame(pairs, "k string, d date")
    spine = spark.createDataFrame([(start + dt.timedelta(days=i),) for i in range(45)], "d date")
    got = {r.d: (r.d1, r.d7, r.d28) for r in trailing_distinct(df, "k", "d", [1, 7, 28], spine).collect()}
    for i in range(45):
        day = start + dt.timedelta(days=i)
        want = tuple(
            len({k for k, d in pairs if day - dt.timedelta(days=w - 1) <= d <= day}) for w in (1, 7, 28)
        )
        assert got[day] == want


def test_connected_components(spark):
    links = [("t1", "a"), ("t1", "b"), ("t2", "b"), ("t2", "c"), ("t3", "d"), ("t4", "e"), ("t4", "d"), ("t5", "z"), ("t6", "c"), ("t6", "y")]
    df = spark.createDataFrame(links, "tid string, dev string")
    got = {r.dev: r.component for r in connected_components(df, "dev", "tid").collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "y": "a", "d": "d", "e": "d", "z": "z"}


def test_page_transitions_cross_time_buckets(spark):
    hour = 3_600_000_000
    base = 1_606_000_000_000_000

    def view(ts, page, user="u", sid=1):
        return {
            "event_date": "20201201",
            "event_timestamp": ts,
            "event_name": "page_view",
            "user_pseudo_id": user,
            "event_params": params(ga_session_id=sid, page_location=f"https://s.example/{page}?x=1"),
        }

    rows = [
        view(base, "a"), view(base + 10, "b"), view(base + 10, "a"),
        view(base + 3 * hour, "c"), view(base + 3 * hour, "c"),
        view(base + 9 * hour, "a"),
        view(base, "a", user="v"), view(base + 1, "b", user="v"),
    ]
    got = {(r.from_page, r.to_page): (r.transitions, r.sessions) for r in page_transitions(export_rows(spark, rows), "20201101", "20210131").collect()}
    p = "https://s.example/"
    # Session u in (time, page) order: a, a, b, c, c, a.
    assert got == {
        (p + "a", p + "a"): (1, 1),
        (p + "a", p + "b"): (2, 2),
        (p + "b", p + "c"): (1, 1),
        (p + "c", p + "c"): (1, 1),
        (p + "c", p + "a"): (1, 1),
    }


def test_session_paths(spark):
    def ev(ts, name, user="u", sid=1):
        return {"event_date": "20201201", "event_timestamp": ts, "event_name": name, "user_pseudo_id": user, "event_params": params(ga_session_id=sid)}

    rows = [
        ev(1, "session_start"), ev(2, "view_item"), ev(2, "page_view"), ev(3, "purchase"),
        ev(1, "session_start", sid=2),
        ev(5, "page_view", user="w"), ev(6, "purchase", user="w"),
    ]
    staged = stage_events(flatten_events(export_rows(spark, rows)))
    got = {r.path: (r.sessions, r.purchasing_sessions, r.share_pct) for r in session_paths(staged).collect()}
    assert got == {
        "session_start > page_view > view_item": (1, 1, 33.33),
        "session_start": (1, 0, 33.33),
        "page_view > purchase": (1, 1, 33.33),
    }


def test_connected_components_of_long_chains_and_shared_links(spark):
    chain = [(i, f"a{i}") for i in range(300)] + [(i + 1, f"a{i}") for i in range(300)]
    star = [(1000 + i, "hub") for i in range(500)] + [(5000, "alone")]
    pairs = spark.createDataFrame(chain + star, "dev long, tid string")
    got = {r.dev: r.component for r in connected_components(pairs, "dev", "tid").collect()}
    expected = {i: 0 for i in range(301)} | {1000 + i: 1000 for i in range(500)} | {5000: 5000}
    assert got == expected
