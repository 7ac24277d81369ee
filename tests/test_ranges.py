"""Summaries of date ranges against exact figures."""

from __future__ import annotations

import datetime as dt
import math

import pytest

import builders as b
from cartwheel.operators.flatten import flatten_events
from cartwheel.operators.staging import stage_events
from cartwheel.plans.inputs import staged_from_source
from cartwheel.plans.ranges import DaySummaries, date_range_summary_job

RUN = dt.datetime(2021, 2, 1, 6, tzinfo=dt.timezone.utc)


def exact_days(staged) -> dict:
    """Users, sessions and order values of each day."""
    days: dict = {}
    orders: dict = {}
    for r in staged.select("event_date", "user_pseudo_id", "session_id", "event_name", "order_key", "purchase_revenue").collect():
        users, sessions = days.setdefault(r.event_date, (set(), set()))
        if r.user_pseudo_id is not None:
            users.add(r.user_pseudo_id)
            if r.session_id is not None:
                sessions.add((r.user_pseudo_id, r.session_id))
        if r.event_name == "purchase" and r.order_key is not None:
            key = (r.event_date, r.order_key)
            orders[key] = orders.get(key, 0) + round((r.purchase_revenue or 0) * 10**6)
    values: dict = {}
    for (day, _), micros in orders.items():
        values.setdefault(day, []).append(math.floor(micros / 10**4 + 0.5) / 100)
    return {day: (users, sessions, values.get(day, [])) for day, (users, sessions) in days.items()}


def check_range(row, days: dict) -> None:
    inside = [found for day, found in days.items() if row.first_day <= day <= row.last_day]
    for estimate, k in ((row.est_users, 0), (row.est_sessions, 1)):
        exact = len(set().union(*(found[k] for found in inside)))
        assert abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact), row
    values = sorted(v for found in inside for v in found[2])
    assert row.orders == len(values)
    if not values:
        assert row.median_order_value is None
        return
    low, high = max(math.floor(0.49 * len(values)), 1), min(math.ceil(0.51 * len(values)), len(values))
    assert values[low - 1] <= row.median_order_value <= values[high - 1], row
    assert row.median_order_value in values


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_every_range_is_within_the_stated_error(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    days = exact_days(staged_from_source(spark, source))
    rows = date_range_summary_job(spark, source).collect()
    length = (max(days) - min(days)).days + 1
    assert len({(r.first_day, r.last_day) for r in rows}) == len(rows) == length * (length + 1) // 2
    for row in rows:
        check_range(row, days)


@pytest.fixture
def staged(spark):
    """Made-up events with a day without events, one without orders and rows without a user."""
    rows = [b.purchase(day, n, user, 1.5 * n, None, []) for day in ("20210101", "20210104") for n in range(3) for user in ("a", "b", None)]
    rows.append({"event_date": "20210102", "event_timestamp": 1, "event_name": "page_view", "user_pseudo_id": "a"})
    return stage_events(flatten_events(b.export_rows(spark, rows), RUN))


def test_a_new_day_leaves_other_summaries_as_they_are(spark, staged, tmp_path):
    summaries = DaySummaries(spark, str(tmp_path / "days"))
    assert summaries.all_ranges().collect() == []
    summaries.put_days(staged, ["20210101", "20210102"])
    before = summaries.table.version().parts
    summaries.put_days(staged, ["20210104"])
    after = summaries.table.version().parts
    assert {day: after[day] for day in before} == before and set(after) - set(before) == {"20210104"}
    rows = summaries.all_ranges().collect()
    assert len(rows) == 10
    days = exact_days(staged)
    for row in rows:
        check_range(row, days)


def test_one_range_equals_its_row_among_all(spark, staged, tmp_path):
    summaries = DaySummaries(spark, str(tmp_path / "days"))
    summaries.put_days(staged, ["20210101", "20210102", "20210104"])
    for row in summaries.all_ranges().collect():
        one = summaries.one_range(*(f"{day:%Y%m%d}" for day in (row.first_day, row.last_day))).collect()
        assert [tuple(r) for r in one] == [tuple(row)[2:]]
    # A day whose events are gone loses its summary.
    summaries.put_days(staged.where("event_date < '2021-01-04'"), ["20210104"])
    assert summaries.one_range("20210103", "20210109").first().asDict() == {
        "est_users": 0.0, "est_sessions": 0.0, "orders": 0, "median_order_value": None,
    }
