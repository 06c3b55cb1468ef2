"""Every query that has reference SQL matches DuckDB, on clean and on odd tables."""

import os

import pytest

from kredo import jobs
from kredo.operators import activity, companies, features, history, log_analytics, outcomes, quality, reports, scoring, series, shipments
from kredo.sources import drops
from kredo.streaming import closed_days
from tests.oracle import assert_same, duck

ORACLES = {
    "eligible_shipments": shipments.ELIGIBLE_SHIPMENTS_SQL,
    "active_cohort": shipments.ACTIVE_COHORT_SQL,
    "recent_activity": activity.RECENT_ACTIVITY_SQL,
    "lifetime_value": activity.LIFETIME_VALUE_SQL,
    "prior_activity": activity.PRIOR_ACTIVITY_SQL,
    "prior_lifetime_value": activity.PRIOR_LIFETIME_VALUE_SQL,
    "customer_daily_activity": activity.CUSTOMER_DAILY_ACTIVITY_SQL,
    "latest_active_days": activity.LATEST_ACTIVE_DAYS_SQL,
    "recent_recency": activity.RECENT_RECENCY_SQL,
    "prior_recency": activity.PRIOR_RECENCY_SQL,
    "customer_features": features.CUSTOMER_FEATURES_SQL,
    "customer_ratings": scoring.CUSTOMER_RATINGS_SQL,
    "horizon_scores": scoring.HORIZON_SCORES_SQL,
    "final_rating": scoring.FINAL_RATING_SQL,
    "benefit_limit": scoring.BENEFIT_LIMIT_SQL,
    "customer_tenure_ratios": scoring.CUSTOMER_TENURE_RATIOS_SQL,
    "scoring_factors": scoring.SCORING_FACTORS_SQL,
    "score_breakdown": scoring.SCORE_BREAKDOWN_SQL,
    "rating_override_audit": scoring.RATING_OVERRIDE_AUDIT_SQL,
    "shipments_current": shipments.CURRENT_SHIPMENTS_SQL,
    "log_daily_summary": log_analytics.LOG_DAILY_SUMMARY_SQL,
    "rating_as_of": log_analytics.RATING_AS_OF_SQL,
    "log_rerun_days": log_analytics.LOG_RERUN_DAYS_SQL,
    "rating_day_over_day": log_analytics.RATING_DAY_OVER_DAY_SQL,
    "customer_rating_trajectory": log_analytics.CUSTOMER_RATING_TRAJECTORY_SQL,
    "previous_snapshot": history.PREVIOUS_SNAPSHOT_SQL,
    "log_retention": history.LOG_RETENTION_SQL,
    "history_rebuild_from_log": history.HISTORY_REBUILD_FROM_LOG_SQL,
    "shipment_versions": quality.SHIPMENT_VERSIONS_SQL,
    "late_loaded_shipments": quality.LATE_LOADED_SHIPMENTS_SQL,
    "history_duplicate_keys": quality.HISTORY_DUPLICATE_KEYS_SQL,
    "history_label_check": quality.HISTORY_LABEL_CHECK_SQL,
    "shipment_column_profile": quality.SHIPMENT_COLUMN_PROFILE_SQL,
    "daily_shipment_counts": series.DAILY_SHIPMENT_COUNTS_SQL,
    "company_recent_reach": series.COMPANY_RECENT_REACH_SQL,
    "top_recent_customers": series.TOP_RECENT_CUSTOMERS_SQL,
    "history_survivors": reports.HISTORY_SURVIVORS_SQL,
    "history_upsert": reports.CURRENT_HISTORY_SQL,
    "log_append": reports.LOG_APPEND_SQL,
    "log_daily_changes": reports.LOG_DAILY_CHANGES_SQL,
    "daily_run_rerun": reports.CURRENT_HISTORY_SQL,
    "ratings_text_export": scoring.CUSTOMER_RATINGS_SQL,
    "daily_rating_run": reports.CURRENT_HISTORY_SQL,
    "rating_pairs": reports.RATING_PAIRS_SQL,
    "rating_histogram": reports.RATING_HISTOGRAM_SQL,
    "transition_counts": reports.TRANSITION_COUNTS_SQL,
    "transition_percent": reports.TRANSITION_PERCENT_SQL,
    "missing_ratings": reports.MISSING_RATINGS_SQL,
    "rating_swings": reports.RATING_SWINGS_SQL,
    "rating_category_counts": reports.RATING_CATEGORY_COUNTS_SQL,
    "customer_counts": reports.CUSTOMER_COUNTS_SQL,
    "new_rated_customers": reports.NEW_RATED_CUSTOMERS_SQL,
    "lapsed_customers": reports.LAPSED_CUSTOMERS_SQL,
    "limit_tier_counts": reports.LIMIT_TIER_COUNTS_SQL,
    "shipment_drop_ingest": drops.SHIPMENT_DROP_INGEST_SQL,
    "streaming_drop_ingest": drops.SHIPMENT_DROP_INGEST_SQL,
    "streaming_recent_activity": activity.RECENT_ACTIVITY_SQL,
    "streaming_daily_shipment_counts": series.DAILY_SHIPMENT_COUNTS_SQL,
    "streaming_latest_rating": history.HISTORY_REBUILD_FROM_LOG_SQL,
    "history_log_reconciliation": log_analytics.HISTORY_LOG_RECONCILIATION_SQL,
    "phone_spelling_groups": quality.PHONE_SPELLING_GROUPS_SQL,
    "shipments_scan": shipments.SHIPMENTS_SCAN_SQL,
    "recent_window": shipments.RECENT_WINDOW_SQL,
    "prior_window": shipments.PRIOR_WINDOW_SQL,
    "distinct_active_days": activity.DISTINCT_ACTIVE_DAYS_SQL,
    "active_day_rank": activity.ACTIVE_DAY_RANK_SQL,
    "distinct_companies": activity.DISTINCT_COMPANIES_SQL,
    "flag_counts": activity.FLAG_COUNTS_SQL,
    "volume_segments": scoring.VOLUME_SEGMENTS_SQL,
    "ratings_projection": reports.TODAY_BATCH_SQL,
    "incremental_ratings": scoring.CUSTOMER_RATINGS_SQL,
    "streaming_closed_days": closed_days.CLOSED_DAYS_SQL,
    "buyer_active_spells": activity.BUYER_ACTIVE_SPELLS_SQL,
    "shipment_subtotals": series.SHIPMENT_SUBTOTALS_SQL,
    "company_return_shift": companies.COMPANY_RETURN_SHIFT_SQL,
    "shipment_rating_in_force": outcomes.SHIPMENT_RATING_IN_FORCE_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(data_dir, request):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, tables, name):
    got = getattr(jobs, name)(spark, tables)
    assert_same(got, duck(tables, ORACLES[name]))
