"""Jobs against their DuckDB reference SQL on generated tables, including the odd ones."""

from __future__ import annotations

import pytest

from cartwheel.plans import (
    audits,
    channels,
    corrections,
    customers,
    daily_run,
    dimensions,
    ingest,
    inputs,
    marts,
    merchandising,
    products,
    quality,
    refresh,
    reports,
    sessions,
    trends,
)
from cartwheel.plans import reference_sql as ref
from cartwheel.plans.products import item_lines_job
from cartwheel.streaming import alerts, rollups
from cartwheel.streaming import ingest as stream_ingest
from cartwheel.testing import diff_rows, duckdb_rows, spark_rows

CASES = {
    "referrer_sources": (channels.referrer_sources_job, ref.REFERRER_SOURCES_SQL),
    "campaign_attribution": (channels.campaign_attribution_job, ref.CAMPAIGN_ATTRIBUTION_SQL),
    "daily_metrics_by_platform": (channels.daily_metrics_by_platform_job, ref.DAILY_METRICS_BY_PLATFORM_SQL),
    "product_margins": (merchandising.product_margins_job, ref.PRODUCT_MARGINS_SQL),
    "abandoned_carts": (merchandising.abandoned_carts_job, ref.ABANDONED_CARTS_SQL),
    "revenue_reconciliation": (merchandising.revenue_reconciliation_job, ref.REVENUE_RECONCILIATION_SQL),
    "price_change_effect": (merchandising.price_change_effect_job, ref.PRICE_CHANGE_EFFECT_SQL),
    "parameter_breakdown": (dimensions.parameter_breakdown_job, ref.PARAMETER_BREAKDOWN_SQL),
    "expire_old_events": (refresh.expire_old_events_job, ref.EXPIRED_EVENTS_SQL),
    "refresh_marts": (refresh.refresh_marts_job, ref.MART_CHANGES_SQL),
    "erase_devices": (corrections.erase_devices_job, ref.ERASED_DEVICES_SQL),
    "shard_changes": (corrections.shard_changes_job, ref.SHARD_CHANGES_SQL),
    "load_stream_and_batch": (stream_ingest.load_stream_and_batch_job, ref.STREAM_AND_BATCH_SQL),
    "daily_metrics": (marts.daily_metrics_job, ref.DAILY_METRICS_SQL),
    "weekly_metrics": (marts.weekly_metrics_job, ref.WEEKLY_METRICS_SQL),
    "weekly_metrics_iso_year": (marts.weekly_metrics_iso_year_job, ref.WEEKLY_METRICS_ISO_YEAR_SQL),
    "monthly_metrics": (marts.monthly_metrics_job, ref.MONTHLY_METRICS_SQL),
    "first_purchase_date": (marts.first_purchase_date_job, ref.FIRST_PURCHASE_DATE_SQL),
    "top_products": (marts.top_products_job, ref.TOP_PRODUCTS_SQL),
    "item_lines": (item_lines_job, ref.ITEM_LINES_SQL),
    "stg_events": (lambda s, d: inputs.stg_events_job(s, d).drop("ingested_at"), ref.STG_EVENTS_SQL),
    "customer_summary": (customers.customer_summary_job, ref.CUSTOMER_SUMMARY_SQL),
    "cohort_retention": (customers.cohort_retention_job, ref.COHORT_RETENTION_SQL),
    "repeat_purchase_rate": (customers.repeat_purchase_rate_job, ref.REPEAT_PURCHASE_RATE_SQL),
    "new_vs_returning_monthly": (customers.new_vs_returning_monthly_job, ref.NEW_VS_RETURNING_MONTHLY_SQL),
    "time_to_first_purchase": (customers.time_to_first_purchase_job, ref.TIME_TO_FIRST_PURCHASE_SQL),
    "order_facts": (customers.order_facts_job, ref.ORDER_FACTS_SQL),
    "session_summary": (sessions.session_summary_job, ref.SESSION_SUMMARY_SQL),
    "purchase_funnel": (sessions.purchase_funnel_job, ref.PURCHASE_FUNNEL_SQL),
    "cart_abandonment": (sessions.cart_abandonment_job, ref.CART_ABANDONMENT_SQL),
    "engaged_session_rate": (sessions.engaged_session_rate_job, ref.ENGAGED_SESSION_RATE_SQL),
    "active_users": (sessions.active_users_job, ref.ACTIVE_USERS_SQL),
    "hourly_traffic": (sessions.hourly_traffic_job, ref.HOURLY_TRAFFIC_SQL),
    "user_activity": (sessions.user_activity_job, ref.USER_ACTIVITY_SQL),
    "heavy_user_detection": (sessions.heavy_user_detection_job, ref.HEAVY_USER_DETECTION_SQL),
    "event_name_profile": (sessions.event_name_profile_job, ref.EVENT_NAME_PROFILE_SQL),
    "page_popularity": (sessions.page_popularity_job, ref.PAGE_POPULARITY_SQL),
    "page_transitions": (sessions.page_transitions_job, ref.PAGE_TRANSITIONS_SQL),
    "session_paths": (sessions.session_paths_job, ref.SESSION_PATHS_SQL),
    "session_length_percentiles": (sessions.session_length_percentiles_job, ref.SESSION_LENGTH_PERCENTILES_SQL),
    "revenue_by_traffic_source": (sessions.revenue_by_traffic_source_job, ref.REVENUE_BY_TRAFFIC_SOURCE_SQL),
    "revenue_by_device": (sessions.revenue_by_device_job, ref.REVENUE_BY_DEVICE_SQL),
    "revenue_by_country": (sessions.revenue_by_country_job, ref.REVENUE_BY_COUNTRY_SQL),
    "conversion_by_traffic_source": (sessions.conversion_by_traffic_source_job, ref.CONVERSION_BY_TRAFFIC_SOURCE_SQL),
    "top_products_by_category": (products.top_products_by_category_job, ref.TOP_PRODUCTS_BY_CATEGORY_SQL),
    "product_pairs": (products.product_pairs_job, ref.PRODUCT_PAIRS_SQL),
    "product_daily_sales": (products.product_daily_sales_job, ref.PRODUCT_DAILY_SALES_SQL),
    "category_revenue_share": (products.category_revenue_share_job, ref.CATEGORY_REVENUE_SHARE_SQL),
    "basket_size": (products.basket_size_job, ref.BASKET_SIZE_SQL),
    "view_to_purchase_rate": (products.view_to_purchase_rate_job, ref.VIEW_TO_PURCHASE_RATE_SQL),
    "coupon_usage": (products.coupon_usage_job, ref.COUPON_USAGE_SQL),
    "product_identity_changes": (products.product_identity_changes_job, ref.PRODUCT_IDENTITY_CHANGES_SQL),
    "transaction_id_quality": (audits.transaction_id_quality_job, ref.TRANSACTION_ID_QUALITY_SQL),
    "duplicate_events_report": (audits.duplicate_events_report_job, ref.DUPLICATE_EVENTS_REPORT_SQL),
    "late_events_report": (audits.late_events_report_job, ref.LATE_EVENTS_REPORT_SQL),
    "param_key_profile": (audits.param_key_profile_job, ref.PARAM_KEY_PROFILE_SQL),
    "refund_summary": (audits.refund_summary_job, ref.REFUND_SUMMARY_SQL),
    "shard_inventory": (audits.shard_inventory_job, ref.SHARD_INVENTORY_SQL),
    "ingest_plan": (ingest.ingest_plan_job, ref.INGEST_PLAN_SQL),
    "rolling_7day_revenue": (trends.rolling_7day_revenue_job, ref.ROLLING_7DAY_REVENUE_SQL),
    "week_over_week_growth": (trends.week_over_week_growth_job, ref.WEEK_OVER_WEEK_GROWTH_SQL),
    "check_not_null": (quality.check_not_null_job, ref.CHECK_NOT_NULL_SQL),
    "check_unique_days": (quality.check_unique_days_job, ref.CHECK_UNIQUE_DAYS_SQL),
    "check_row_count": (quality.check_row_count_job, ref.CHECK_ROW_COUNT_SQL),
    "rfm_scores": (customers.rfm_scores_job, ref.RFM_SCORES_SQL),
    "cohort_revenue": (customers.cohort_revenue_job, ref.COHORT_REVENUE_SQL),
    "landing_pages": (sessions.landing_pages_job, ref.LANDING_PAGES_SQL),
    "page_engagement": (sessions.page_engagement_job, ref.PAGE_ENGAGEMENT_SQL),
    "promotion_performance": (sessions.promotion_performance_job, ref.PROMOTION_PERFORMANCE_SQL),
    "export_reports": (reports.export_reports_job, ref.EXPORT_REPORTS_SQL),
    "end_to_end_run": (daily_run.end_to_end_run_job, ref.END_TO_END_RUN_SQL),
    "replay_load_requests": (ingest.replay_load_requests_job, ref.REPLAY_LOAD_REQUESTS_SQL),
    "reload_changed_days": (ingest.reload_changed_days_job, ref.RELOAD_CHANGED_DAYS_SQL),
    "validate_export": (audits.validate_export_job, ref.VALIDATE_EXPORT_SQL),
    "revenue_anomalies": (trends.revenue_anomalies_job, ref.REVENUE_ANOMALIES_SQL),
    "identity_stitching": (customers.identity_stitching_job, ref.IDENTITY_STITCHING_SQL),
    "streaming_daily_revenue": (rollups.streaming_daily_revenue_job, ref.STREAMING_DAILY_REVENUE_SQL),
    "streaming_session_counts": (rollups.streaming_session_counts_job, ref.STREAMING_SESSION_COUNTS_SQL),
    "streaming_heavy_user_alerts": (alerts.streaming_heavy_user_alerts_job, ref.STREAMING_HEAVY_USER_ALERTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    source = f"{data_root}/{folder}"
    cols, got = spark_rows(job(spark, source))
    want_cols, want = duckdb_rows(sql, source)
    assert cols == want_cols
    assert diff_rows(got, want) == ""


def _without_load_time(job):
    def run(spark, source):
        return job(spark, source).drop("ingested_at")

    return run


RAW_CASES = {
    "incremental_ingest": (ingest.incremental_ingest_job, ref.RAW_EVENTS_SQL),
    "ingest_previous_day": (ingest.ingest_previous_day_job, ref.PREVIOUS_DAY_RAW_EVENTS_SQL),
    "rebuild_raw_events": (ingest.rebuild_raw_events_job, ref.REBUILT_RAW_EVENTS_SQL),
    "streaming_ingest": (stream_ingest.streaming_ingest_job, ref.ALL_RAW_EVENTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(RAW_CASES))
def test_raw_table_jobs_match_flattened_export(spark, data_root, folder, name):
    job, sql = RAW_CASES[name]
    source = f"{data_root}/{folder}"
    cols, got = spark_rows(_without_load_time(job)(spark, source))
    want_cols, want = duckdb_rows(sql, source)
    assert cols == want_cols
    assert diff_rows(got, want) == ""
