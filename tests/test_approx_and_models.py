"""Approximate answers within their error bounds; sampling and models on the generated tables."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import approx, customers, models, products
from cartwheel.plans.inputs import staged_from_source
from cartwheel.plans.marts import daily_metrics
from cartwheel.sources.export import read_export
from cartwheel.testing import duckdb_rows


def within(est: float, exact: int) -> bool:
    return abs(est - exact) <= 2 if exact < 40 else abs(est - exact) <= 0.05 * exact


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.01"


def test_approx_daily_active_users(spark, source):
    got = {r.event_date: r for r in approx.approx_daily_active_users_job(spark, source).collect()}
    _, exact = duckdb_rows(
        "SELECT event_date, count(DISTINCT user_pseudo_id), count(DISTINCT CASE WHEN event_name = 'purchase' THEN user_pseudo_id END), count(*) FROM event_export GROUP BY 1",
        source,
    )
    assert len(got) == len(exact)
    for day, users, buyers, rows in exact:
        assert within(got[day].est_users, users) and within(got[day].est_buyers, buyers)
        assert got[day].rows_in_day == rows


def test_approx_weekly_sessions(spark, source):
    got = {r.week_start_date: r for r in approx.approx_weekly_sessions_job(spark, source).collect()}
    _, exact = duckdb_rows(
        """SELECT CAST(date_trunc('week', CAST(strptime(event_date, '%Y%m%d') AS DATE)) AS DATE) AS w,
             count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND s IS NOT NULL THEN (user_pseudo_id, s) END),
             count(DISTINCT user_pseudo_id), count(*)
           FROM (SELECT *, (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value AS s FROM event_export)
           GROUP BY 1""",
        source,
    )
    for w, sessions, users, events in exact:
        assert within(got[w].est_sessions, sessions) and within(got[w].est_users, users) and got[w].events == events


def test_approx_order_value_quantiles_rank_error(spark, source):
    staged = staged_from_source(spark, source)
    orders = customers.order_facts(staged).withColumn("w", F.trunc("event_date", "week"))
    values: dict = {}
    for r in orders.select("w", "revenue").collect():
        values.setdefault(r.w, []).append(r.revenue)
    for r in approx.approx_order_value_quantiles(customers.order_facts(staged)).collect():
        vals = sorted(values[r.week_start_date])
        n = len(vals)
        assert r.orders == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert est in vals[lo - 1 : hi]


def test_approx_top_items(spark, source):
    lines = products.item_lines(read_export(spark, source))
    n = lines.count()
    counts = {r.item_id: r["count"] for r in lines.groupBy("item_id").count().collect()}
    got = {r.item_id: r for r in approx.approx_top_items(lines, 0.01).collect()}
    assert {i for i, c in counts.items() if c >= 0.01 * n} <= set(got)
    for item_id, r in got.items():
        assert counts[item_id] >= (0.01 - 0.001) * n
        assert abs(r.est_lines - counts[item_id]) <= 0.001 * n and r.total_lines == n


def test_full_sample_equals_exact(spark, source):
    staged = staged_from_source(spark, source)
    full = {r.event_date: (r.est_gross_revenue, r.sampled_orders) for r in approx.sampled_daily_revenue(staged, 1.0).collect()}
    assert full == {r.event_date: (r.gross_revenue, r.total_orders) for r in daily_metrics(staged).collect()}
    tenth = approx.sampled_daily_revenue(staged, 0.1).collect()
    assert {r.event_date for r in tenth} == set(full)
    assert 0 < sum(r.sampled_orders for r in tenth) < sum(v[1] for v in full.values()) / 2


def test_events_from_the_purchase_on_are_no_features(spark):
    names = ["view_item", "purchase", "scroll"]
    rows = [{"event_date": date(2020, 11, 1), "event_timestamp": i, "event_name": n, "user_pseudo_id": "u", "session_id": 1,
             "session_engaged": True} for i, n in enumerate(names)]
    staged = spark.createDataFrame(rows)
    got = models.session_start_features(staged).first()
    assert (got.purchased, got.n_view_item, got.n_scroll, got.n_other) == (True, 1, 0, 0)
    only_purchase = models.session_start_features(staged.where("event_name = 'purchase'")).first()
    assert (only_purchase.purchased, only_purchase.n_other, only_purchase.early_engaged) == (True, 0, 0)


def test_models_produce_well_formed_results(spark, source):
    staged = staged_from_source(spark, source)
    seg = models.customer_segments(staged, k=3).collect()
    assert {r.segment for r in seg} <= {0, 1, 2} and len(seg) == customers.customer_summary(staged).count()
    prop = models.purchase_propensity(staged).collect()
    assert all(0.0 <= r.propensity <= 1.0 for r in prop)
    assert any(r.in_training for r in prop) and any(not r.in_training for r in prop)
    lines = products.item_lines(read_export(spark, source))
    recs = models.product_recommendations(lines, k=3, min_orders=1)
    owned = lines.select("user_pseudo_id", "item_id").distinct()
    assert recs.join(owned, ["user_pseudo_id", "item_id"]).count() == 0
    assert recs.groupBy("user_pseudo_id").count().agg(F.max("count")).first()[0] <= 3
    buyers = owned.where("user_pseudo_id is not null").select("user_pseudo_id").distinct()
    assert recs.select("user_pseudo_id").distinct().count() == buyers.count()
    fc = models.revenue_forecast(staged).collect()
    assert len(fc) == 14 and all(r.forecast_gross_revenue >= 0 for r in fc)


def test_jobs_read_the_whole_export_unless_given_a_range(spark, data_root):
    source = f"{data_root}/sf0.01"
    early = "event_date < '2020-11-01'"
    assert approx.sampled_daily_revenue_job(spark, source).where(early).count() > 0
    assert approx.sampled_daily_revenue_job(spark, source, "20201101", "20210131").where(early).count() == 0
    buyers = read_export(spark, source).where("event_name = 'purchase'").select("user_pseudo_id").distinct().dropna()
    assert models.customer_segments_job(spark, source).count() == buyers.count()
    assert models.purchase_propensity_job(spark, source).where("first_event_date < '2020-11-01'").count() > 0
    lines = products.item_lines(read_export(spark, source), None, None).select("user_pseudo_id").distinct().dropna()
    assert models.product_recommendations_job(spark, source).select("user_pseudo_id").distinct().count() == lines.count()


def test_a_buyer_of_all_best_sellers_is_offered_the_next_products(spark):
    rows = [(user, i, f"top{i:02}") for user in ("heavy", "other") for i in range(25)]
    rows += [("third", 100 + i, f"rare{i}") for i in range(6)]
    lines = spark.createDataFrame(rows, "user_pseudo_id string, event_timestamp long, item_id string")
    got = models.product_recommendations(lines).orderBy("user_pseudo_id", "rank").collect()
    assert [r.item_id for r in got if r.user_pseudo_id == "heavy"] == [f"rare{i}" for i in range(5)]
    assert [r.item_id for r in got if r.user_pseudo_id == "third"] == [f"top{i:02}" for i in range(5)]


def test_partners_of_best_sellers_are_offered_in_many_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(models, "OFFERS_PER_TASK", 500)
    # Everybody has the best seller, which was once bought with each of the others.
    rows = [(f"u{u:03}", u, item) for u in range(300) for item in ("best", f"p{u % 60:02}")]
    lines = spark.createDataFrame(rows, "user_pseudo_id string, event_timestamp long, item_id string")
    partners = {f"p{i:02}": 5 for i in range(60)}
    both = [("best", p, n) for p, n in partners.items()] + [(p, "best", n) for p, n in partners.items()]
    both = spark.createDataFrame(both, "item_id string, partner string, orders_together long")
    offered = models.offered_partners(lines.select("user_pseudo_id", "item_id"), both)
    per_task = [r["count"] for r in offered.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 300 * 61 + 600 and max(per_task) < 3000
    got = {(r.user_pseudo_id, r.rank): (r.item_id, r.score) for r in models.product_recommendations(lines).collect()}
    for u in range(300):
        others = [p for p in partners if p != f"p{u % 60:02}"][:5]
        assert [got[f"u{u:03}", i] for i in range(1, 6)] == [(p, 5) for p in others]


def test_no_purchases_give_an_empty_forecast(spark, data_root):
    staged = staged_from_source(spark, f"{data_root}/sf0.001").where("event_name != 'purchase'")
    assert models.revenue_forecast(staged).count() == 0


def test_short_histories_give_defined_results(spark, data_root):
    staged = staged_from_source(spark, f"{data_root}/sf0.01", "20201101", "20201110")
    scored = models.purchase_propensity(staged)
    assert scored.where("in_training").count() > 0 and scored.where("propensity is null").count() == 0
    unsold = staged.where("event_name <> 'purchase'")
    assert models.customer_segments(unsold).count() == 0
    assert models.buyer_value_forecast(unsold).count() == 0
    assert models.purchase_propensity(staged.limit(0)).count() == 0
    assert models.buyer_value_forecast(staged.limit(0)).count() == 0
    # Nobody can have bought 30 days before the end, so spending goes on as it was.
    early = models.buyer_value_forecast(staged)
    assert early.count() > 0 and early.where("expected_revenue <> recent_revenue").count() == 0


def test_expected_value_of_buyers_beats_their_last_month(spark, data_root):
    """The last 30 days aren't shown to the model; its error there is smaller than that of carrying on as before."""
    staged = staged_from_source(spark, f"{data_root}/sf0.1", None, None)
    cut = staged.agg(F.date_sub(F.max("event_date"), 30)).first()[0]
    forecast = models.buyer_value_forecast(staged.where(F.col("event_date") <= cut))
    later = staged.where((F.col("event_date") > cut) & (F.col("event_name") == "purchase"))
    spent = later.groupBy("user_pseudo_id").agg(F.sum("purchase_revenue").alias("spent"))
    error = lambda c: F.avg(F.pow(F.col(c) - F.col("spent"), 2))
    row = forecast.join(spent, "user_pseudo_id", "left").fillna(0.0, ["spent"]).agg(
        F.count("*").alias("n"), error("expected_revenue").alias("model"), error("recent_revenue").alias("same")
    ).first()
    assert row.n > 100 and row.model < row.same
