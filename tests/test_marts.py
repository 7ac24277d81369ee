"""Daily, weekly and product marts on hand-derived cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from builders import export_rows, item, params, purchase, raw_rows
from cartwheel.functions.money import money, money_share_pct
from cartwheel.operators.flatten import flatten_events
from cartwheel.operators.staging import stage_events
from cartwheel.plans.marts import daily_metrics, first_purchase_date, top_products, weekly_metrics

D = dt.date

# (day, timestamp, event, user, session, revenue, refund); timestamps unrelated to days on purpose.
G1 = [
    ("20201227", 100, "session_start", "u1", 1, None, None),
    ("20201227", 110, "purchase", "u1", 1, 10.00, None),
    ("20201228", 200, "session_start", "u1", 2, None, None),
    ("20201228", 201, "session_start", "u1", 2, None, None),
    ("20201228", 202, "session_start", "u2", 2, None, None),
    ("20201228", 203, "session_start", "u3", None, None, None),
    ("20201228", 204, "session_start", "u5", 9, None, None),
    ("20201228", 210, "purchase", "u1", 2, 20.00, 5.00),
    ("20201228", 220, "purchase", "u2", 2, 30.00, None),
    ("20201228", 220, "purchase", "u2", 2, 30.00, None),
    ("20201230", 300, "session_start", "u3", 3, None, None),
    ("20201230", 310, "refund", "u1", 2, None, 7.00),
    ("20210101", 400, "purchase", "u2", 4, 15.00, None),
    ("20210101", 410, "purchase", "u3", 5, None, None),
    ("20210104", 500, "session_start", "u4", None, None, None),
    ("20210104", 510, "purchase", None, 6, 8.00, None),
    ("20210111", 600, "session_start", "u1", 7, None, None),
]


@pytest.fixture(scope="module")
def g1(spark):
    keys = ["event_date", "event_timestamp", "event_name", "user_pseudo_id", "session_id", "purchase_revenue", "refund_value"]
    return stage_events(raw_rows(spark, [dict(zip(keys, r)) for r in G1]))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_metrics_hand_case(g1):
    assert rows(daily_metrics(g1)) == [
        (D(2020, 12, 27), 10.0, 0.0, 10.0, 1, 10.0, 1, 1, 0, 1, 100.0),
        (D(2020, 12, 28), 80.0, 5.0, 75.0, 2, 40.0, 2, 1, 1, 3, 66.67),
        (D(2021, 1, 1), 15.0, 0.0, 15.0, 2, 7.5, 2, 1, 1, None, None),
        (D(2021, 1, 4), 8.0, 0.0, 8.0, 0, None, 0, None, None, 0, None),
    ]


def test_weekly_metrics_splits_new_year(g1):
    assert rows(weekly_metrics(g1)) == [
        (D(2020, 12, 21), D(2020, 12, 27), 52, 2020, 10.0, 0.0, 10.0, 1, 10.0, 1, 1, 0, 1, 100.0),
        (D(2020, 12, 28), D(2021, 1, 3), 53, 2020, 80.0, 5.0, 75.0, 2, 40.0, 3, 2, 1, 4, 50.0),
        (D(2020, 12, 28), D(2021, 1, 3), 53, 2021, 15.0, 0.0, 15.0, 2, 7.5, 3, 2, 1, 0, None),
        (D(2021, 1, 4), D(2021, 1, 10), 1, 2021, 8.0, 0.0, 8.0, 0, None, None, None, None, 0, None),
        (D(2021, 1, 11), D(2021, 1, 17), 2, 2021, 0.0, 0.0, 0.0, 0, None, None, None, None, 1, 0.0),
    ]


def test_weekly_metrics_iso_year_merges_new_year(g1):
    week53 = [r for r in rows(weekly_metrics(g1, iso_year_label=True)) if r[0] == D(2020, 12, 28)]
    assert week53 == [(D(2020, 12, 28), D(2021, 1, 3), 53, 2020, 95.0, 5.0, 90.0, 4, 23.75, 3, 2, 1, 4, 100.0)]


def test_first_purchase_date(g1):
    assert rows(first_purchase_date(g1)) == [
        ("u1", D(2020, 12, 27), 2),
        ("u2", D(2020, 12, 28), 2),
        ("u3", D(2021, 1, 1), 1),
    ]


def test_rounding_order_differs_by_grain(spark):
    raw = raw_rows(
        spark,
        [
            {"event_date": "20201201", "event_timestamp": 1, "event_name": "purchase", "user_pseudo_id": "a", "purchase_revenue": 0.504},
            {"event_date": "20201201", "event_timestamp": 2, "event_name": "purchase", "user_pseudo_id": "b", "purchase_revenue": 0.502},
        ],
    )
    staged = stage_events(raw)
    day = daily_metrics(staged).first()
    week = weekly_metrics(staged).first()
    assert (day.gross_revenue, day.avg_order_value) == (1.01, 0.50)
    assert (week.gross_revenue, week.avg_order_value) == (1.01, 0.51)


def test_money_sums_exactly_and_rounds_half_away_from_zero(spark):
    # 0.1 + 0.2 in binary floating point is 0.30000000000000004; 1.005 is below 1.005 in binary.
    raw = raw_rows(
        spark,
        [
            {"event_date": "20201201", "event_timestamp": i, "event_name": "purchase", "user_pseudo_id": "a", "purchase_revenue": v}
            for i, v in enumerate([0.1, 0.2, 1.005])
        ],
    )
    r = daily_metrics(stage_events(raw)).first()
    assert r.gross_revenue == 1.31
    assert r.avg_order_value == 0.44


def test_top_products_hand_case(spark):
    lines = {
        1: [item("A", "Mug", "Home", 10.0, 1, 10.0), item("A", "Mug", "Home", 5.0, 4, 20.0)],
        2: [item("B", "Cap", None, 10.0, 1, 10.0), item("B", "Cap", "", 10.0, 1, 10.0)],
        3: [item("B", "Cap", "(not set)", 5.0, 1, 5.0), item("B", "Cap", "Uncategorized Items", 5.0, 1, 5.0)],
        4: [item("A", "Mug", "Office", 12.0, None, 12.0), item("(not set)", "Pen", "Office", 2.0, 5, 10.0)],
        5: [
            item(None, "Pin", "Office", 1.0, 1, 1.0),
            item("C", "(not set)", "Office", 1.0, 1, 1.0),
            item("D", None, "Office", 1.0, 1, 1.0),
            item("E", "Bag", "Office", 1.0, 1, 0.0),
            item("E", "Bag", "Office", 1.0, 1, None),
        ],
    }
    events = [purchase("20201201", n, f"u{n}", items=its) for n, its in lines.items()]
    events.append(purchase("20201201", 6, "u6", items=[item("A", "Mug", "Home", 10.0, 1, 10.0)], name="view_item"))
    events.append(purchase("20210201", 7, "u7", items=[item("A", "Mug", "Home", 10.0, 1, 10.0)]))
    events.append(purchase("20201201", 8, "u8", items=[]))
    events.append(purchase("20201201", 9, "u9", items=None) | {"items": None})
    out = rows(top_products(export_rows(spark, events), "20201101", "20210131"))
    assert out == [
        ("(not set)", "Pen", "Office", 10.0, 5, 1, 2.0, 4, 1),
        ("A", "Mug", "Home", 30.0, 5, 2, 7.5, 1, 1),
        ("A", "Mug", "Office", 12.0, None, 1, 12.0, 3, 4),
        ("B", "Cap", "Uncategorized", 30.0, 4, 4, 7.5, 1, 3),
    ]


def flat(spark, **row):
    base = {"event_date": "20201201", "event_timestamp": 110, "event_name": "purchase", "user_pseudo_id": "u1"}
    base.update(row)
    run = dt.datetime(2021, 2, 1, 6, tzinfo=dt.timezone.utc)
    return stage_events(flatten_events(export_rows(spark, [base]), run)).first()


def test_flatten_and_stage_edge_cases(spark):
    assert flat(spark, event_params=params(ga_session_id=7)).session_id == 7
    assert flat(spark, event_params=params(ga_session_id="7")).session_id is None
    assert flat(spark, event_params=None).session_id is None
    assert flat(spark, event_params=params(page_title=["a", "b"])).session_id is None
    assert flat(spark, event_params=params(session_engaged="1")).session_engaged is True
    assert flat(spark, event_params=params(session_engaged="0")).session_engaged is False
    assert flat(spark, event_params=params(session_engaged=1)).session_engaged is False
    r = flat(spark, ecommerce=None)
    assert r.transaction_id is None
    assert (r.purchase_revenue, r.refund_value, r.tax_value, r.shipping_value) == (0.0, 0.0, 0.0, 0.0)
    assert flat(spark, ecommerce=("(not set)", 1.0, None, None, None)).transaction_id is None
    assert flat(spark).order_key == "u1_110"
    assert flat(spark, user_pseudo_id=None).order_key is None


def test_repeated_session_key_fails(spark):
    # A deliberately broken parameter bag, made up for the test.
    with pytest.raises((PySparkException, CapturedException, Exception)):
        flat(spark, event_params=params(ga_session_id=[1, 2]))


def test_malformed_day_fails(spark):
    # A day that does not exist in the calendar, made up for the test.
    with pytest.raises(Exception):
        flat(spark, event_date="20210229")


def test_new_year_week_without_purchases_after_the_turn_has_the_weeks_buyers(spark):
    rows = [purchase("20201230", 1, "u1", 10.0), {"event_date": "20210102", "event_timestamp": 2, "event_name": "page_view", "user_pseudo_id": "u1"}]
    week = weekly_metrics(stage_events(flatten_events(export_rows(spark, rows)))).orderBy("year").collect()
    assert [(r.year, r.unique_customers, r.new_customers, r.returning_customers) for r in week] == [(2020, 1, 1, 0), (2021, 1, 1, 0)]


def test_shares_are_rounded_once(spark):
    amounts = [(1234499.96, 10000000.0), (0.005, 100.0), (-1.0, 8.0), (1.0, 0.0), (None, 5.0), (3.0, 3.0)]
    df = spark.createDataFrame(amounts, "part double, whole double").select(money("part").alias("part"), money("whole").alias("whole"))
    shares = [r[0] for r in df.select(money_share_pct("part", "whole")).collect()]
    assert shares == [12.34, 0.01, -12.5, None, None, 100.0]
