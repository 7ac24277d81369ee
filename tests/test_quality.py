"""Quality checks flag planted defects and fail the quality stage."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import raw_rows
from cartwheel.plans.quality import QualityCheckFailed, assert_passed, check_not_null, check_row_count, check_unique

D = dt.date


@pytest.fixture()
def mart(spark):
    # A small daily mart with a repeated day and a NULL, planted for the test.
    return spark.createDataFrame(
        [(D(2020, 12, 1), 10.0, 1), (D(2020, 12, 1), 5.0, None), (None, 1.0, 2), (None, 2.0, 3)],
        "event_date date, gross_revenue double, total_orders long",
    )


def test_not_null(mart):
    result = check_not_null(mart)
    assert [tuple(r) for r in result.collect()] == [
        ("event_date", 1, 2, False),
        ("gross_revenue", 2, 0, True),
        ("total_orders", 3, 1, False),
    ]
    with pytest.raises(QualityCheckFailed):
        assert_passed("not_null", result)
    assert_passed("not_null", check_not_null(mart.where("event_date IS NOT NULL AND total_orders IS NOT NULL")))


def test_unique(mart):
    result = check_unique(mart)
    assert sorted((tuple(r) for r in result.collect()), key=str) == sorted([(D(2020, 12, 1), 2), (None, 2)], key=str)
    with pytest.raises(QualityCheckFailed):
        assert_passed("unique", result, mode="empty")


def test_row_count(spark):
    raw = raw_rows(spark, [{"event_date": "20201101", "event_timestamp": 1}, {"event_date": "20201103", "event_timestamp": 2}])
    result = check_row_count(raw, "20201101", "20201103")
    assert [tuple(r) for r in result.orderBy("event_date").collect()] == [
        ("20201101", 1, True),
        ("20201102", 0, False),
        ("20201103", 1, True),
    ]
    with pytest.raises(QualityCheckFailed):
        assert_passed("row_count", result)
