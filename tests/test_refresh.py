"""Marts brought up to date from summaries, and raw events past their retention date."""

from __future__ import annotations

import datetime as dt
import random

import pytest

import builders as b
from cartwheel.operators.flatten import flatten_events
from cartwheel.operators.staging import stage_events
from cartwheel.plans.ingest import incremental_ingest
from cartwheel.plans.marts import daily_metrics, top_products, weekly_metrics
from cartwheel.plans.refresh import MartStore, changed_rows
from cartwheel.sources.raw import RawTable

RUN = dt.datetime(2021, 2, 1, 6, tzinfo=dt.timezone.utc)
# A week split by New Year, its neighbours, and a day on which nobody bought anything.
DAYS = ["20201226", "20201229", "20201231", "20210101", "20210103", "20210105"]
QUIET = "20210112"


@pytest.fixture(scope="module")
def export(spark):
    """Made-up purchases and sessions with repeated rows, missing users and orders on two days."""
    pick = random.Random(5)
    rows = []
    for day in DAYS:
        for _ in range(12):
            user = pick.choice(["a", "b", "c", "d", "e", None])
            lines = [b.item(f"i{n}", f"name {n}", None, 1.5, pick.choice([1, None]), pick.choice([0.0, 2.005])) for n in range(pick.randrange(4))]
            rows.append(b.purchase(day, pick.randrange(6), user, pick.choice([None, 1.005, 7.1]), pick.choice([None, 0.5]), lines))
            start = {"event_date": day, "event_timestamp": 1, "event_name": "session_start", "user_pseudo_id": user}
            rows.append(start | {"event_params": b.params(ga_session_id=pick.randrange(3))})
    rows.append({"event_date": QUIET, "event_timestamp": 1, "event_name": "page_view", "user_pseudo_id": "a"})
    return b.export_rows(spark, rows).coalesce(1)


def contents(mart) -> list[str]:
    return sorted(map(str, mart.collect()))


def check_marts(store, export, days):
    """The stored marts equal those built from all events of the days."""
    rows = export.where(export.event_date.isin(days))
    staged = stage_events(flatten_events(rows, RUN))
    full = {"daily_metrics": daily_metrics(staged), "weekly_metrics": weekly_metrics(staged), "top_products": top_products(rows, None, None)}
    for name, mart in full.items():
        assert contents(store.marts[name].read()) == contents(mart), name


def test_days_loaded_in_any_order_give_the_full_marts(spark, export, tmp_path):
    store, raw = MartStore(spark, str(tmp_path)), flatten_events(export, RUN)
    done = []
    for days in (["20201231", "20210105"], ["20201226"], [QUIET, "20210103", "20210101"], ["20201229"]):
        assert store.add_days(raw, export, days + done) == days
        store.refresh()
        done += days
        check_marts(store, export, done)
    before = {name: table.version().number for name, table in store.marts.items()}
    assert store.add_days(raw, export, DAYS) == []
    store.refresh()
    assert {name: table.version().number for name, table in store.marts.items()} == before


def test_a_failed_refresh_is_made_good_by_the_next(spark, export, tmp_path, monkeypatch):
    store, raw = MartStore(spark, str(tmp_path)), flatten_events(export, RUN)
    store.add_days(raw, export, DAYS[1:])
    store.refresh()
    old = contents(store.marts["weekly_metrics"].read())
    store.add_days(raw, export, DAYS[:1])
    with monkeypatch.context() as broken:
        broken.setattr(store.marts["weekly_metrics"], "store", lambda rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.refresh()
    assert contents(store.marts["weekly_metrics"].read()) == old
    store.refresh()
    check_marts(store, export, DAYS)


def test_changed_rows(spark):
    columns = "event_date string, orders long, rate double"
    old = spark.createDataFrame([("1", 1, None), ("2", 1, 0.5), ("3", 1, None)], columns)
    new = spark.createDataFrame([("1", 1, 0.0), ("2", 1, 0.5), ("3", 1, None), ("4", None, None)], columns)
    found = sorted(tuple(row) for row in changed_rows("daily_metrics", old, new).collect())
    assert found == [("daily_metrics", "1", None, None, "updated"), ("daily_metrics", "4", None, None, "inserted")]


def test_expired_days_stay_away_and_in_the_daily_mart(spark, export, tmp_path):
    store, raw = MartStore(spark, str(tmp_path)), RawTable(spark, str(tmp_path / "raw"))
    shards = b.shard_listing(spark, DAYS)

    def load(day):
        incremental_ingest(spark, export, shards, raw, day, day, RUN)
        store.add_days(raw.read(), export, [day])
        store.refresh(["daily_metrics"])

    for day in DAYS[:4]:
        load(day)
    whole, kept = raw.version().number, contents(raw.read().where("event_date >= '20201231'"))
    assert sorted(map(tuple, raw.expire("20201231").collect())) == [(day, 24) for day in DAYS[:2]]
    assert contents(raw.read()) == kept
    assert raw.expire("20201231").count() == 0
    assert incremental_ingest(spark, export, shards, raw, DAYS[0], DAYS[0], RUN).days_loaded == []
    raw.write_days(flatten_events(export.where(export.event_date == DAYS[1]), RUN))
    assert contents(raw.read()) == kept
    raw.roll_back(whole)
    assert contents(raw.read()) == kept
    load(DAYS[4])
    staged = stage_events(flatten_events(export.where(export.event_date.isin(DAYS[:5])), RUN))
    assert contents(store.marts["daily_metrics"].read()) == contents(daily_metrics(staged))
