"""Physical plans: pushed filters, pruned columns, no shuffles where none are needed."""

from __future__ import annotations

import pytest

from cartwheel.operators.flatten import flatten_events
from cartwheel.operators.staging import stage_events
from cartwheel.plans import marts, sessions
from cartwheel.plans.inputs import raw_from_export, staged_from_source
from cartwheel.sources.export import read_export


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(autouse=True)
def long_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "3000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_flatten_and_staging_do_not_shuffle(spark, source):
    plan = plan_of(stage_events(flatten_events(read_export(spark, source))))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_day_range_reaches_the_scan(spark, source):
    plan = plan_of(raw_from_export(read_export(spark, source), "20201201", "20201231"))
    assert "GreaterThanOrEqual(event_date,20201201)" in plan
    assert "LessThanOrEqual(event_date,20201231)" in plan


def test_session_lookup_reads_only_needed_parameter_leaves(spark, source):
    plan = plan_of(marts.daily_metrics_job(spark, source))
    sessions_scan = [line for line in plan.split("\n") if "ReadSchema" in line and "event_params" in line]
    assert sessions_scan
    for line in sessions_scan:
        schema = line[line.index("ReadSchema"):]
        assert "int_value" in schema and "string_value" not in schema and "double_value" not in schema


def test_item_scan_reads_only_needed_item_fields(spark, source):
    from cartwheel.operators.items import sold_lines
    from pyspark.sql import functions as F

    events = read_export(spark, source).where(F.col("event_name") == "purchase")
    for lines in (sold_lines(events, keep=[]), sold_lines(events, keep=[], position=True)):
        schema = [line for line in plan_of(lines).split("\n") if "ReadSchema" in line][0]
        assert "item_brand" not in schema and "coupon" not in schema and "item_revenue" in schema


def test_marts_have_no_python_cartesian_or_nested_loop(spark, source):
    staged = staged_from_source(spark, source)
    for df in (marts.daily_metrics(staged), marts.weekly_metrics(staged), sessions.session_summary(staged)):
        plan = plan_of(df)
        for bad in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_opening_paths_limit_rows_before_the_shuffle(spark, source):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(sessions.session_paths_job(spark, source))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan
