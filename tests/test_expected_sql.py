import os

import pytest

from bucketry.plans import alerts, ingest, reports, revenue_jobs, sessions, trends, unique_users
from sql_check import compare, duck

CASES = [
    ("ingest_activity", ingest.ingest_activity, ingest.ACTIVITY_EVENTS_SQL),
    ("ingest_tag_events", ingest.ingest_tag_events, ingest.TAG_EVENTS_SQL),
    ("ingest_revenue_events", ingest.ingest_revenue_events, ingest.REVENUE_EVENTS_SQL),
    ("line_quality_by_file", ingest.line_quality_by_file, ingest.LINE_COUNTS_PER_FILE_SQL),
    ("render_event_time", ingest.render_event_time, ingest.RENDERED_EVENT_TIME_SQL),
    ("assign_time_buckets", ingest.assign_time_buckets, ingest.BUCKETED_EVENTS_SQL),
    ("unnest_tags", ingest.unnest_tags, ingest.TAG_OCCURRENCES_SQL),
    ("unique_users_exact", unique_users.unique_users_exact, unique_users.EXACT_USERS_PER_BUCKET_SQL),
    ("unique_users_daily_exact", unique_users.unique_users_daily_exact, unique_users.EXACT_USERS_PER_DAY_SQL),
    ("user_retention_daily", unique_users.user_retention_daily, unique_users.DAILY_RETENTION_SQL),
    ("tag_counts_exact", trends.tag_counts_exact, trends.EXACT_TAG_COUNTS_SQL),
    ("top_tags_exact", trends.top_tags_exact, trends.TOP_TAGS_PER_BUCKET_SQL),
    ("top_tags_whole_span", trends.top_tags_whole_span, trends.TOP_TAGS_OVERALL_SQL),
    ("tag_risers_hourly", trends.tag_risers_hourly, trends.HOURLY_TAG_RISES_SQL),
    ("backfill_revenue_exact", revenue_jobs.backfill_revenue_exact, revenue_jobs.EXACT_REVENUE_PER_BUCKET_SQL),
    ("revenue_incremental_merge", revenue_jobs.revenue_incremental_merge, revenue_jobs.EXACT_REVENUE_PER_BUCKET_SQL),
    ("revenue_no_dedup", revenue_jobs.revenue_no_dedup, revenue_jobs.RAW_REVENUE_PER_BUCKET_SQL),
    ("revenue_hourly", revenue_jobs.revenue_hourly, revenue_jobs.EXACT_REVENUE_PER_HOUR_SQL),
    ("revenue_daily", revenue_jobs.revenue_daily, revenue_jobs.EXACT_REVENUE_PER_DAY_SQL),
    ("revenue_gross_and_refunds", revenue_jobs.revenue_gross_and_refunds, revenue_jobs.GROSS_AND_REFUNDS_PER_BUCKET_SQL),
    ("tx_first_delivery_flags", revenue_jobs.tx_first_delivery_flags, revenue_jobs.FIRST_DELIVERY_FLAGS_SQL),
    ("redelivered_transactions", revenue_jobs.redelivered_transactions, revenue_jobs.REDELIVERED_PAIRS_SQL),
    ("tx_ids_in_several_buckets", revenue_jobs.tx_ids_in_several_buckets, revenue_jobs.IDS_IN_SEVERAL_BUCKETS_SQL),
    ("revenue_state_versions", revenue_jobs.revenue_state_versions, revenue_jobs.REVENUE_AFTER_EACH_FILE_SQL),
    ("bloom_saturation_report", revenue_jobs.bloom_saturation_report, revenue_jobs.BLOOM_FILL_PER_BUCKET_SQL),
    ("late_arrivals_report", reports.late_arrivals_report, reports.LATE_ARRIVALS_PER_DAY_SQL),
    ("producer_clock_report", reports.producer_clock_report, reports.PRODUCER_CLOCKS_SQL),
    ("state_lookup_keys", reports.state_lookup_keys, reports.STATE_LOOKUPS_PER_FILE_SQL),
    ("daily_overview", reports.daily_overview, reports.DAILY_OVERVIEW_SQL),
    ("revenue_per_active_user_daily", reports.revenue_per_active_user_daily, reports.REVENUE_PER_ACTIVE_USER_SQL),
    ("revenue_peak_buckets", reports.revenue_peak_buckets, reports.PEAK_REVENUE_BUCKETS_SQL),
    ("duplicate_files", reports.duplicate_files, reports.REDELIVERED_FILES_SQL),
    ("generic_bucketed_metric", reports.generic_bucketed_metric, reports.AMOUNTS_PER_HOUR_SQL),
    ("user_sessions_daily", sessions.user_sessions_daily, sessions.DAILY_VISITS_SQL),
    ("hourly_alerts", alerts.hourly_alerts, alerts.UNUSUAL_HOURS_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_expected_sql(spark, sf001, con, name, query, sql):
    got, want = compare(query(spark, sf001), con, sql)
    assert len(got) == len(want), name
    assert got == want, name
