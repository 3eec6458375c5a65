"""Jobs compared with their reference SQL over the small tables and the odd-rows copy."""

import os

import pytest

from searchlake.plans import jobs, reference_sql as sql
from searchlake.testing import compare

CASES = [
    ("keyword_title_match", jobs.keyword_title_match, sql.KEYWORD_TITLE_MATCH_SQL),
    ("catalog_vocabulary", jobs.catalog_vocabulary, sql.CATALOG_VOCABULARY_SQL),
    ("catalog_tfidf", jobs.catalog_tfidf, sql.CATALOG_TFIDF_SQL),
    ("normalize_searches", jobs.normalize_searches_day, sql.NORMALIZE_SEARCHES_SQL),
    ("top_corrected_titles", jobs.top_corrected_titles, sql.TOP_CORRECTED_TITLES_SQL),
    ("unmatched_keywords", jobs.unmatched_keywords, sql.UNMATCHED_KEYWORDS_SQL),
    ("match_rate_daily", jobs.match_rate_daily, sql.MATCH_RATE_DAILY_SQL),
    ("dim_subscription", jobs.dim_subscription_load, sql.DIM_SUBSCRIPTION_SQL),
    ("dim_network", jobs.dim_network_load, sql.DIM_NETWORK_SQL),
    ("dim_category", jobs.dim_category_load, sql.DIM_CATEGORY_SQL),
    ("dim_platform", jobs.dim_platform_load, sql.DIM_PLATFORM_SQL),
    ("bridge", jobs.bridge_user_plan_load, sql.BRIDGE_USER_PLAN_SQL),
    ("fact", jobs.fact_search_load, sql.FACT_SEARCH_SQL),
    ("mart_search_base", jobs.mart_search_base, sql.MART_SEARCH_BASE_SQL),
    ("mart_search_category", jobs.mart_search_category, sql.MART_SEARCH_CATEGORY_SQL),
    ("mart_plan_month", jobs.mart_plan_month, sql.MART_PLAN_MONTH_SQL),
    ("kpi_totals", jobs.kpi_totals, sql.KPI_TOTALS_SQL),
    ("volume_by_user_state", jobs.volume_by_user_state, sql.VOLUME_BY_USER_STATE_SQL),
    ("slot_category_heatmap", jobs.slot_category_heatmap, sql.SLOT_CATEGORY_HEATMAP_SQL),
    ("top_keywords", jobs.top_keywords, sql.TOP_KEYWORDS_SQL),
    ("daily_active_users", jobs.daily_active_users, sql.DAILY_ACTIVE_USERS_SQL),
    ("ready_to_convert_users", jobs.ready_to_convert_users, sql.READY_TO_CONVERT_USERS_SQL),
    ("late_events_report", jobs.late_events_report, sql.LATE_EVENTS_SQL),
    ("malformed_plan_entries", jobs.malformed_plan_entries, sql.MALFORMED_PLAN_ENTRIES_SQL),
    ("raw_null_profile", jobs.raw_null_profile, sql.RAW_NULL_PROFILE_SQL),
    ("catalog_genre_normalize", jobs.catalog_genre_normalize, sql.CATALOG_GENRE_NORMALIZE_SQL),
    ("duplicate_event_ids", jobs.duplicate_event_ids, sql.DUPLICATE_EVENT_IDS_SQL),
    ("attribute_classify", jobs.attribute_classify, sql.ATTRIBUTE_CLASSIFY_SQL),
    ("catalog_duplicate_slugs", jobs.catalog_duplicate_slugs, sql.CATALOG_DUPLICATE_SLUGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, name, job, query):
    root = os.path.join(data_dir, folder)
    assert compare(job(spark, root), query, root) == []


ODD_CASES = ["keyword_title_match", "bridge", "fact", "mart_search_base", "mart_plan_month",
             "late_events_report", "malformed_plan_entries", "raw_null_profile", "duplicate_event_ids",
             "attribute_classify"]


@pytest.mark.parametrize("name,job,query", [c for c in CASES if c[0] in ODD_CASES],
                         ids=[c[0] for c in CASES if c[0] in ODD_CASES])
def test_odd_rows_match_reference_sql(spark, data_dir, name, job, query):
    root = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd-rows copy next to the test data")
    assert compare(job(spark, root), query, root) == []
