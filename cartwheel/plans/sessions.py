"""Session, traffic and engagement analyses.

A session is a (user_pseudo_id, session_id) pair with both present. Every
per-session or per-device measure is an algebraic aggregate (partial
aggregation before the shuffle), so a device holding a large share of the
rows does not load one task with its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.calendar import (
    iso_weekday,
    local_day_of_micros,
    local_hour_of_micros,
    week_start,
)
from cartwheel.functions.keys import session_pair
from cartwheel.functions.money import money, money_share_pct, pct, round_money, safe_mean
from cartwheel.functions.params import has_int_param, page_path, param_first, param_int
from cartwheel.operators.ranking import nearest_rank_percentiles
from cartwheel.operators.trailing import day_spine_between, trailing_distinct
from cartwheel.plans.ingest import DEFAULT_END, DEFAULT_START
from cartwheel.plans.inputs import staged_from_source
from cartwheel.session import shared_dir
from cartwheel.sources.export import read_export, shard_range

SESSION = ["user_pseudo_id", "session_id"]
MICROS_PER_MINUTE = 60_000_000


def _is(name: str):
    return F.col("event_name") == F.lit(name)


def session_rows(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull())


def session_summary(staged: DataFrame) -> DataFrame:
    """One row per session: span, events, page views, engagement, orders, revenue."""
    per = session_rows(staged).groupBy(*SESSION).agg(
        F.min("event_date").alias("first_event_date"),
        F.min("event_timestamp").alias("started_at_us"),
        F.max("event_timestamp").alias("ended_at_us"),
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_if(_is("page_view")).cast("long").alias("page_views"),
        F.max(_is("session_start")).alias("has_session_start"),
        F.max("session_engaged").alias("engaged"),
        F.count_distinct(F.when(_is("purchase"), F.col("order_key"))).cast("long").alias("orders"),
        F.sum(F.when(_is("purchase"), money("purchase_revenue")).otherwise(F.lit(0).cast("decimal(28,10)"))).alias("_rev"),
    )
    return per.select(
        *SESSION,
        "first_event_date",
        "started_at_us",
        "ended_at_us",
        ((F.col("ended_at_us") - F.col("started_at_us")) / F.lit(1_000_000.0)).alias("duration_s"),
        "events",
        "page_views",
        "has_session_start",
        "engaged",
        "orders",
        round_money("_rev").alias("revenue"),
    )


def _session_flags(staged: DataFrame) -> DataFrame:
    return session_rows(staged).groupBy(*SESSION).agg(
        F.min("event_date").alias("_first"),
        F.max(_is("view_item")).alias("_viewed"),
        F.max(_is("add_to_cart")).alias("_carted"),
        F.max(_is("begin_checkout")).alias("_checked_out"),
        F.max(_is("purchase")).alias("_purchased"),
    )


def purchase_funnel(staged: DataFrame) -> DataFrame:
    """Per session start day: sessions reaching each shopping step (counted independently)."""
    return _session_flags(staged).groupBy(F.col("_first").alias("event_date")).agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.count_if("_viewed").cast("long").alias("viewed"),
        F.count_if("_carted").cast("long").alias("carted"),
        F.count_if("_checked_out").cast("long").alias("checked_out"),
        F.count_if("_purchased").cast("long").alias("purchased"),
    )


def promotion_performance(staged: DataFrame) -> DataFrame:
    """Per session start day: promotion views and selections, and how selecting sessions converted.

    A session counts once per flag, from any of its rows on any day; revenue
    is the exact purchase revenue of the sessions that selected a promotion.
    """
    per = session_rows(staged).groupBy(*SESSION).agg(
        F.min("event_date").alias("_first"),
        F.max(_is("view_promotion")).alias("_viewed"),
        F.max(_is("select_promotion")).alias("_selected"),
        F.max(_is("purchase")).alias("_purchased"),
        F.sum(F.when(_is("purchase"), money("purchase_revenue")).otherwise(F.lit(0).cast("decimal(28,10)"))).alias("_rev"),
    )
    day = per.groupBy(F.col("_first").alias("event_date")).agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.count_if("_viewed").cast("long").alias("promo_viewed_sessions"),
        F.count_if("_selected").cast("long").alias("promo_selected_sessions"),
        F.count_if(F.col("_selected") & F.col("_purchased")).cast("long").alias("selected_purchasing_sessions"),
        F.count_if(~F.col("_selected") & F.col("_purchased")).cast("long").alias("_other_buying"),
        F.sum(F.when(F.col("_selected"), F.col("_rev")).otherwise(F.lit(0).cast("decimal(38,10)"))).alias("_sel_rev"),
    )
    return day.select(
        "event_date",
        "sessions",
        "promo_viewed_sessions",
        "promo_selected_sessions",
        "selected_purchasing_sessions",
        round_money("_sel_rev").alias("selected_revenue"),
        pct("promo_selected_sessions", "promo_viewed_sessions").alias("selection_rate_pct"),
        pct("selected_purchasing_sessions", "promo_selected_sessions").alias("selected_purchase_rate_pct"),
        pct("_other_buying", F.col("sessions") - F.col("promo_selected_sessions")).alias("other_purchase_rate_pct"),
    )


def cart_abandonment(staged: DataFrame) -> DataFrame:
    """Per week: sessions that added to cart, and those among them that never purchased."""
    carting = _session_flags(staged).where("_carted")
    return (
        carting.groupBy(week_start("_first").alias("week_start_date"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("carting_sessions"),
            F.count_if(~F.col("_purchased")).cast("long").alias("abandoned_sessions"),
        )
        .withColumn("abandonment_rate_pct", pct("abandoned_sessions", "carting_sessions"))
    )


def engaged_session_rate(staged: DataFrame) -> DataFrame:
    """Per day: sessions active that day and those engaged that day."""
    per = session_rows(staged).groupBy("event_date", *SESSION).agg(F.max("session_engaged").alias("_eng"))
    return (
        per.groupBy("event_date")
        .agg(
            F.count(F.lit(1)).cast("long").alias("sessions"),
            F.count_if("_eng").cast("long").alias("engaged_sessions"),
        )
        .withColumn("engaged_rate_pct", pct("engaged_sessions", "sessions"))
    )


def active_users(staged: DataFrame) -> DataFrame:
    """Daily, trailing 7-day and 28-day active users and daily buyers, every calendar day."""
    users = staged.where(F.col("user_pseudo_id").isNotNull())
    spine = day_spine_between(staged, "event_date")
    windows = trailing_distinct(users, "user_pseudo_id", "event_date", [1, 7, 28], spine)
    buyers = (
        users.where(_is("purchase"))
        .groupBy("event_date")
        .agg(F.count_distinct("user_pseudo_id").cast("long").alias("buyers"))
    )
    return windows.join(buyers, "event_date", "left").select(
        "event_date",
        F.col("d1").alias("dau"),
        F.col("d7").alias("wau"),
        F.col("d28").alias("mau28"),
        F.coalesce(F.col("buyers"), F.lit(0)).cast("long").alias("buyers"),
    )


def hourly_traffic(staged: DataFrame) -> DataFrame:
    """Events, users, purchases and revenue by local weekday and hour of the event time."""
    ts = F.col("event_timestamp")
    return staged.groupBy(
        iso_weekday(local_day_of_micros(ts)).alias("weekday"), local_hour_of_micros(ts).alias("hour")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_distinct("user_pseudo_id").cast("long").alias("users"),
        F.count_if(_is("purchase")).cast("long").alias("purchases"),
        round_money(F.sum(F.when(_is("purchase"), money("purchase_revenue")).otherwise(F.lit(0).cast("decimal(28,10)")))).alias("gross_revenue"),
    )


def user_activity(staged: DataFrame) -> DataFrame:
    """Per device: events, sessions, active days, first and last day, purchases, share of all rows."""
    total = staged.count()
    per = staged.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_distinct("session_id").cast("long").alias("sessions"),
        F.count_distinct("event_date").cast("long").alias("active_days"),
        F.min("event_date").alias("first_seen"),
        F.max("event_date").alias("last_seen"),
        F.count_if(_is("purchase")).cast("long").alias("purchases"),
    )
    return per.select(
        "user_pseudo_id",
        "events",
        "sessions",
        "active_days",
        "first_seen",
        "last_seen",
        "purchases",
        safe_mean("events", "active_days").alias("events_per_active_day"),
        pct("events", F.lit(total), 4).alias("event_share_pct"),
    )


def heavy_user_detection(export: DataFrame, min_daily_events: int = 150) -> DataFrame:
    """Devices with at least one day of ``min_daily_events`` rows or more."""
    total = export.count()
    daily = (
        export.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id", "event_date")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(_is("purchase")).alias("_p"))
    )
    per = daily.groupBy("user_pseudo_id").agg(
        F.count_if(F.col("_n") >= min_daily_events).cast("long").alias("flagged_days"),
        F.max("_n").cast("long").alias("max_daily_events"),
        F.sum("_n").cast("long").alias("total_events"),
        F.sum("_p").cast("long").alias("purchases"),
    )
    return per.where(F.col("flagged_days") > 0).select(
        "user_pseudo_id",
        "flagged_days",
        "max_daily_events",
        "total_events",
        pct("total_events", F.lit(total), 4).alias("share_pct"),
        "purchases",
    )


def event_name_profile(staged: DataFrame) -> DataFrame:
    """Per day and exact event name: rows, users, sessions and rows without a user."""
    return staged.groupBy("event_date", "event_name").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_distinct("user_pseudo_id").cast("long").alias("users"),
        F.count_distinct(session_pair()).cast("long").alias("sessions"),
        F.count_if(F.col("user_pseudo_id").isNull()).cast("long").alias("null_user_events"),
    )


def _pages(export: DataFrame, start_day: str | None, end_day: str | None) -> DataFrame:
    rows = shard_range(export, start_day, end_day)
    return rows.select(
        "event_name",
        "event_timestamp",
        "user_pseudo_id",
        param_int("ga_session_id", unique=False).alias("session_id"),
        page_path().alias("page"),
        has_int_param("entrances", 1).alias("_entrance"),
        param_first("engagement_time_msec", "int_value").alias("_engaged_ms"),
    ).where(F.col("page").isNotNull())


def page_engagement(export: DataFrame, start_day: str | None = None, end_day: str | None = None) -> DataFrame:
    """Per page path: rows reporting engagement time, total and mean engaged seconds, engaged users.

    Engagement time is the integer ``engagement_time_msec`` parameter of any
    event on the page; pages without it are left out.
    """
    engaged = _pages(export, start_day, end_day).where(F.col("_engaged_ms").isNotNull())
    per = engaged.groupBy("page").agg(
        F.count(F.lit(1)).cast("long").alias("engagement_events"),
        F.sum("_engaged_ms").cast("decimal(38,3)").alias("_ms"),
        F.count_distinct("user_pseudo_id").cast("long").alias("engaged_users"),
    )
    seconds = F.col("_ms") / F.lit(1000)
    return per.select(
        "page",
        "engagement_events",
        round_money(seconds, 3).alias("total_engagement_s"),
        safe_mean(seconds, "engagement_events").alias("avg_engagement_s"),
        "engaged_users",
    )


def page_popularity(export: DataFrame, start_day: str = DEFAULT_START, end_day: str = DEFAULT_END) -> DataFrame:
    """Per page path: views, users, sessions and landing entrances."""
    return _pages(export, start_day, end_day).groupBy("page").agg(
        F.count_if(_is("page_view")).cast("long").alias("page_views"),
        F.count_distinct("user_pseudo_id").cast("long").alias("users"),
        F.count_distinct(session_pair()).cast("long").alias("sessions"),
        F.count_if(F.coalesce(F.col("_entrance"), F.lit(False))).cast("long").alias("entrances"),
    )


def page_transitions(
    export: DataFrame,
    start_day: str = DEFAULT_START,
    end_day: str = DEFAULT_END,
    bucket_micros: int = MICROS_PER_MINUTE,
) -> DataFrame:
    """Moves from one viewed page to the next within a session.

    Rows are ordered by time, ties by page. Consecutive rows are paired inside
    (session, time bucket) groups; the last row of each bucket is paired with
    the first row of the session's next non-empty bucket, a window over one
    small row per bucket. A session with very many views is thus spread over
    many tasks, whatever its length.
    """
    views = _pages(export, start_day, end_day).where(
        _is("page_view") & F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull()
    ).select(*SESSION, "event_timestamp", "page")
    views = views.withColumn("_bucket", F.floor(F.col("event_timestamp") / F.lit(bucket_micros)))
    inner_w = Window.partitionBy(*SESSION, "_bucket").orderBy("event_timestamp", "page")
    inner = (
        views.withColumn("to_page", F.lead("page").over(inner_w))
        .where(F.col("to_page").isNotNull())
        .select(*SESSION, F.col("page").alias("from_page"), "to_page")
    )
    ends = views.groupBy(*SESSION, "_bucket").agg(
        F.min(F.struct("event_timestamp", "page")).alias("_first"),
        F.max(F.struct("event_timestamp", "page")).alias("_last"),
    )
    across_w = Window.partitionBy(*SESSION).orderBy("_bucket")
    across = (
        ends.withColumn("_next", F.lead("_first").over(across_w))
        .where(F.col("_next").isNotNull())
        .select(*SESSION, F.col("_last.page").alias("from_page"), F.col("_next.page").alias("to_page"))
    )
    moves = inner.unionByName(across)
    return moves.groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).cast("long").alias("transitions"),
        F.count_distinct(*SESSION).cast("long").alias("sessions"),
    )


def landing_pages(export: DataFrame, start_day: str | None = None, end_day: str | None = None) -> DataFrame:
    """Per landing page: sessions that started there, bounces and purchasing sessions.

    A session's landing page is the page of its first page view (by time,
    ties by page). A bounce is a session with exactly one page view; a
    purchasing session has any 'purchase' row. Only the first view per
    session crosses the shuffle, so long sessions stay cheap.
    """
    rows = _pages(export, start_day, end_day).where(
        F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull()
    )
    views = rows.where(_is("page_view"))
    order = Window.partitionBy(*SESSION).orderBy("event_timestamp", "page")
    first = views.select(*SESSION, "page", F.row_number().over(order).alias("_rn")).where(F.col("_rn") == 1)
    counts = views.groupBy(*SESSION).agg(F.count(F.lit(1)).alias("_views"))
    bought = (
        shard_range(export, start_day, end_day)
        .where(_is("purchase") & F.col("user_pseudo_id").isNotNull())
        .select("user_pseudo_id", param_int("ga_session_id", unique=False).alias("session_id"))
        .where(F.col("session_id").isNotNull())
        .distinct()
        .withColumn("_bought", F.lit(True))
    )
    per = (
        first.join(counts, SESSION)
        .join(bought, SESSION, "left")
        .groupBy(F.col("page").alias("landing_page"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("sessions"),
            F.count_if(F.col("_views") == 1).cast("long").alias("bounced_sessions"),
            F.count_if(F.coalesce(F.col("_bought"), F.lit(False))).cast("long").alias("purchasing_sessions"),
        )
    )
    return per.withColumn("bounce_rate_pct", pct("bounced_sessions", "sessions")).withColumn(
        "purchase_rate_pct", pct("purchasing_sessions", "sessions")
    )


def session_paths(staged: DataFrame, steps: int = 3) -> DataFrame:
    """Frequency of each session's opening sequence of event names.

    Only the first ``steps`` rows per session are kept; Spark applies that
    limit per partition before the shuffle, so long sessions move few rows.
    """
    rows = session_rows(staged)
    order = Window.partitionBy(*SESSION).orderBy("event_timestamp", "event_name")
    first = rows.select(*SESSION, "event_name", F.row_number().over(order).alias("_rn")).where(F.col("_rn") <= steps)
    paths = first.groupBy(*SESSION).agg(
        F.array_sort(F.collect_list(F.struct("_rn", "event_name"))).alias("_steps")
    ).select(*SESSION, F.concat_ws(" > ", F.transform("_steps", lambda s: s["event_name"])).alias("path"))
    bought = rows.groupBy(*SESSION).agg(F.max(_is("purchase")).alias("_bought"))
    per_path = (
        paths.join(bought, SESSION)
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).cast("long").alias("sessions"),
            F.count_if("_bought").cast("long").alias("purchasing_sessions"),
        )
    )
    # One row per distinct path: a small table.
    total = F.sum("sessions").over(Window.partitionBy(F.lit(1)))
    return per_path.withColumn("share_pct", pct("sessions", total))


def session_length_percentiles(staged: DataFrame) -> DataFrame:
    """Exact nearest-rank percentiles of session duration and events per week."""
    shared_dir(staged.sparkSession)
    # One row per session, stored once: both percentile passes and the maximum read it.
    sessions = (
        session_summary(staged)
        .select(week_start("first_event_date").alias("week_start_date"), "duration_s", "events")
        .checkpoint(eager=True)
    )
    dur = nearest_rank_percentiles(sessions, ["week_start_date"], "duration_s", [50, 90, 99])
    ev = nearest_rank_percentiles(sessions, ["week_start_date"], "events", [50, 90]).select(
        "week_start_date", F.col("p50").alias("p50_events"), F.col("p90").alias("p90_events")
    )
    longest = sessions.groupBy("week_start_date").agg(F.max("duration_s").alias("max_duration_s"))
    return (
        dur.join(ev, "week_start_date")
        .join(longest, "week_start_date")
        .select(
            "week_start_date",
            F.col("n").alias("sessions"),
            F.col("p50").alias("p50_duration_s"),
            F.col("p90").alias("p90_duration_s"),
            F.col("p99").alias("p99_duration_s"),
            F.col("p50_events").cast("long"),
            F.col("p90_events").cast("long"),
            "max_duration_s",
        )
    )


# ---------------------------------------------------------------- traffic sources


def revenue_by_traffic_source(staged: DataFrame) -> DataFrame:
    """Daily gross, refunds, orders and buyers per first-touch source and medium."""
    p = staged.where(_is("purchase"))
    return p.groupBy("event_date", "traffic_source", "traffic_medium").agg(
        round_money(F.sum(money("purchase_revenue"))).alias("gross_revenue"),
        round_money(F.sum(money("refund_value"))).alias("refund_amount"),
        F.count_distinct("order_key").cast("long").alias("total_orders"),
        F.count_distinct("user_pseudo_id").cast("long").alias("buyers"),
    )


def revenue_by_device(staged: DataFrame) -> DataFrame:
    """Weekly gross, orders, average order and share of the week per device category."""
    p = staged.where(_is("purchase"))
    per = p.groupBy(week_start("event_date").alias("week_start_date"), "device_category").agg(
        F.sum(money("purchase_revenue")).alias("_g"),
        F.count_distinct("order_key").cast("long").alias("total_orders"),
    )
    # Devices per week: a small table.
    week_total = F.sum("_g").over(Window.partitionBy("week_start_date"))
    return per.select(
        "week_start_date",
        "device_category",
        round_money("_g").alias("gross_revenue"),
        "total_orders",
        safe_mean("_g", "total_orders").alias("avg_order_value"),
        money_share_pct("_g", week_total).alias("share_of_week_pct"),
    )


def revenue_by_country(staged: DataFrame) -> DataFrame:
    """Monthly gross, net, orders and buyers per country (taken verbatim)."""
    p = staged.where(_is("purchase"))
    return p.groupBy(F.trunc("event_date", "month").alias("month"), "country").agg(
        round_money(F.sum(money("purchase_revenue"))).alias("gross_revenue"),
        round_money(F.sum(money("purchase_revenue") - money("refund_value"))).alias("net_revenue"),
        F.count_distinct("order_key").cast("long").alias("total_orders"),
        F.count_distinct("user_pseudo_id").cast("long").alias("buyers"),
    )


def conversion_by_traffic_source(staged: DataFrame) -> DataFrame:
    """Sessions, orders and conversion per first-touch source and medium over all input."""
    per = staged.groupBy("traffic_source", "traffic_medium").agg(
        F.count_distinct(F.when(_is("session_start"), session_pair())).cast("long").alias("total_sessions"),
        F.count_distinct(F.when(_is("purchase"), F.col("order_key"))).cast("long").alias("total_orders"),
    )
    return per.withColumn("conversion_rate_pct", pct("total_orders", "total_sessions"))


# ---------------------------------------------------------------- jobs


def _on_staged(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(staged_from_source(spark, source_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


session_summary_job = _on_staged(session_summary)
purchase_funnel_job = _on_staged(purchase_funnel)
cart_abandonment_job = _on_staged(cart_abandonment)
engaged_session_rate_job = _on_staged(engaged_session_rate)
active_users_job = _on_staged(active_users)
hourly_traffic_job = _on_staged(hourly_traffic)
user_activity_job = _on_staged(user_activity)
event_name_profile_job = _on_staged(event_name_profile)
session_paths_job = _on_staged(session_paths)
session_length_percentiles_job = _on_staged(session_length_percentiles)
revenue_by_traffic_source_job = _on_staged(revenue_by_traffic_source)
revenue_by_device_job = _on_staged(revenue_by_device)
revenue_by_country_job = _on_staged(revenue_by_country)
conversion_by_traffic_source_job = _on_staged(conversion_by_traffic_source)


def heavy_user_detection_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_user_detection(read_export(spark, source_dir))


def page_popularity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return page_popularity(read_export(spark, source_dir))


def promotion_performance_job(
    spark: SparkSession, source_dir: str, start_day: str | None = None, end_day: str | None = None
) -> DataFrame:
    return promotion_performance(staged_from_source(spark, source_dir, start_day, end_day))


def page_engagement_job(
    spark: SparkSession, source_dir: str, start_day: str | None = None, end_day: str | None = None
) -> DataFrame:
    return page_engagement(read_export(spark, source_dir), start_day, end_day)


def landing_pages_job(
    spark: SparkSession, source_dir: str, start_day: str | None = None, end_day: str | None = None
) -> DataFrame:
    return landing_pages(read_export(spark, source_dir), start_day, end_day)


def page_transitions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return page_transitions(read_export(spark, source_dir))
