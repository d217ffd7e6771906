"""Each core query agrees with an independent DuckDB statement of it."""

import os

import pytest

from folioscope.operators import duckdb_sql as sql
from folioscope.operators import monitoring, selection, works
from folioscope.plans import (
    analysis_job, bi_job, catalog_job, community_job, erasure_job, incremental_job, master_job, pipeline, profile_job,
)
from tests import duck
from tests.conftest import assert_same_rows, data_root

CASES = [
    ("catalog_keys", catalog_job.catalog_keys, sql.CATALOG_KEYS_SQL),
    ("clean_catalog", catalog_job.books, sql.CLEAN_CATALOG_SQL),
    ("catalog_rejects", catalog_job.catalog_rejects, sql.CATALOG_REJECTS_SQL),
    ("publisher_canonical_map", catalog_job.publisher_canonical_map, sql.PUBLISHER_CANONICAL_MAP_SQL),
    ("distinct_publishers", catalog_job.distinct_publishers, sql.DISTINCT_PUBLISHERS_SQL),
    ("clean_exchange_books", community_job.clean_exchange_books, sql.CLEAN_EXCHANGE_BOOKS_SQL),
    ("clean_community", community_job.community, sql.CLEAN_COMMUNITY_SQL),
    ("item_rating_stats", community_job.item_rating_stats, sql.ITEM_RATING_STATS_SQL),
    ("rating_rejects", community_job.rating_rejects, sql.RATING_REJECTS_SQL),
    ("clean_reader_profiles", community_job.users, sql.CLEAN_READER_PROFILES_SQL),
    ("enrich_ratings", community_job.enrich_ratings, sql.ENRICH_RATINGS_SQL),
    ("demographic_ratings", community_job.demographic_ratings, sql.DEMOGRAPHIC_RATINGS_SQL),
    ("feedback_split", community_job.feedback_split, sql.FEEDBACK_SPLIT_SQL),
    ("build_master", master_job.master, sql.BUILD_MASTER_SQL),
    ("master_summary", master_job.master_summary, sql.MASTER_SUMMARY_SQL),
    ("top_engagement", master_job.top_engagement, sql.TOP_ENGAGEMENT_SQL),
    ("rating_comparison", analysis_job.rating_comparison, sql.RATING_COMPARISON_SQL),
    ("community_favorites", master_job.community_favorites, sql.COMMUNITY_FAVORITES_SQL),
    ("catalog_favorites", master_job.catalog_favorites, sql.CATALOG_FAVORITES_SQL),
    ("hidden_gems", analysis_job.hidden_gems, sql.HIDDEN_GEMS_SQL),
    ("uk_publisher_performance", analysis_job.uk_publisher_performance, sql.UK_PUBLISHER_PERFORMANCE_SQL),
    ("category_frequencies", master_job.category_frequencies, sql.CATEGORY_FREQUENCIES_SQL),
    ("age_group_frequencies", master_job.age_group_frequencies, sql.AGE_GROUP_FREQUENCIES_SQL),
    ("country_frequencies", master_job.country_frequencies, sql.COUNTRY_FREQUENCIES_SQL),
    ("age_group_preferences", analysis_job.age_group_preferences, sql.AGE_GROUP_PREFERENCES_SQL),
    ("rating_histogram", community_job.rating_histogram, sql.RATING_HISTOGRAM_SQL),
    ("preview_rows", catalog_job.preview_rows, sql.PREVIEW_ROWS_SQL),
    ("reader_activity", community_job.reader_activity, sql.READER_ACTIVITY_SQL),
    ("uk_reader_book_ratings", community_job.uk_reader_book_ratings, sql.UK_READER_BOOK_RATINGS_SQL),
    ("gems_by_publisher", bi_job.gems_by_publisher, sql.GEMS_BY_PUBLISHER_SQL),
    ("author_rollup", master_job.author_rollup, sql.AUTHOR_ROLLUP_SQL),
    ("publication_year_rollup", catalog_job.publication_year_rollup, sql.PUBLICATION_YEAR_ROLLUP_SQL),
    ("isbn_bridge_community", community_job.isbn_bridge_community, sql.ISBN_BRIDGE_COMMUNITY_SQL),
    ("isbn_bridge_master", master_job.isbn_bridge_master, sql.ISBN_BRIDGE_MASTER_SQL),
    ("isbn_coverage", master_job.isbn_coverage, sql.ISBN_COVERAGE_SQL),
    ("analysis_reports", analysis_job.analysis_reports, sql.ANALYSIS_REPORTS_SQL),
    ("bi_export", bi_job.bi_export, sql.BI_EXPORT_SQL),
    ("bi_summary", bi_job.bi_summary, sql.BI_SUMMARY_SQL),
    ("publisher_performance", bi_job.publisher_performance, sql.PUBLISHER_PERFORMANCE_SQL),
    ("publisher_category_engagement", bi_job.publisher_category_engagement, sql.PUBLISHER_CATEGORY_ENGAGEMENT_SQL),
    ("rating_scatter", bi_job.rating_scatter, sql.RATING_SCATTER_SQL),
    ("hidden_gem_table", bi_job.hidden_gem_table, sql.HIDDEN_GEM_TABLE_SQL),
    ("hidden_gem_threshold_grid", master_job.hidden_gem_threshold_grid, sql.HIDDEN_GEM_THRESHOLD_GRID_SQL),
    ("catalog_audit", catalog_job.catalog_audit, sql.CATALOG_AUDIT_SQL),
    ("community_audit", community_job.community_audit, sql.COMMUNITY_AUDIT_SQL),
    ("gems_by_age_group", master_job.gems_by_age_group, sql.GEMS_BY_AGE_GROUP_SQL),
    ("profile_inputs", profile_job.profile_inputs, sql.PROFILE_INPUTS_SQL),
    ("null_counts", profile_job.null_counts, sql.NULL_COUNTS_SQL),
    ("top_uk_publishers", master_job.top_uk_publishers, sql.TOP_UK_PUBLISHERS_SQL),
    ("approx_readers_per_book", community_job.approx_readers_per_book, sql.APPROX_READERS_PER_BOOK_SQL),
    ("approx_top_isbns", community_job.approx_top_isbns, sql.APPROX_TOP_ISBNS_SQL),
    ("age_rating_correlation", community_job.age_rating_correlation, sql.AGE_RATING_CORRELATION_SQL),
    ("rating_recency_rollup", community_job.rating_recency_rollup, monitoring.RATING_RECENCY_ROLLUP_SQL),
    ("catalog_quarantine_summary", master_job.catalog_quarantine_summary, sql.CATALOG_QUARANTINE_SUMMARY_SQL),
    ("priority_books", master_job.priority_books, selection.PRIORITY_BOOKS_SQL),
    ("gem_reader_overlap", master_job.gem_reader_overlap, selection.GEM_READER_OVERLAP_SQL),
    ("missing_catalog_books", master_job.missing_catalog_books, selection.MISSING_CATALOG_BOOKS_SQL),
    ("gem_edition_check", master_job.gem_edition_check, works.GEM_EDITION_CHECK_SQL),
    ("series_gaps", master_job.series_gaps, works.SERIES_GAPS_SQL),
    ("publisher_market_reach", master_job.publisher_market_reach, works.PUBLISHER_MARKET_REACH_SQL),
    ("erase_readers", erasure_job.erase_readers, erasure_job.ERASE_READERS_SQL),
    ("profile_shape", profile_job.profile_shape, sql.PROFILE_SHAPE_SQL),
    ("describe_numeric", profile_job.describe_numeric, sql.DESCRIBE_NUMERIC_SQL),
    ("publish_tables", pipeline.publish_tables, sql.PUBLISH_TABLES_SQL),
    ("write_report_csv", pipeline.write_report_csv, sql.BUILD_MASTER_SQL),
    ("incremental_community_refresh", incremental_job.incremental_community_refresh, sql.CLEAN_COMMUNITY_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,statement", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, name, query, statement, data):
    root = data_root()
    data_dir = os.path.join(root, data)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} not present")
    df = query(spark, data_dir)
    con = duck.connect(data_dir)
    expected = duck.run(con, statement)
    assert_same_rows(df.collect(), expected)
