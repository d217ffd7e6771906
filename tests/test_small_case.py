"""A hand-checked case through cleaning, community ratings and master."""

import pytest
from pyspark.sql import functions as F

from folioscope.operators import bi, catalog, community, reports
from folioscope.operators.master import build_master
from tests.fixtures import small_catalog, small_profiles, small_ratings


@pytest.fixture(scope="module")
def master(spark):
    books = catalog.clean_catalog(small_catalog(spark))
    comm = community.community_ratings(small_ratings(spark))
    return build_master(books, comm).cache()


def test_keep_first_in_file_order(spark):
    books = {r["book_key"]: r for r in catalog.clean_catalog(small_catalog(spark)).collect()}
    assert books["080442957X"]["goodreads_rating"] == 3.4
    assert "3333333333" not in books
    assert len(books) == 4


def test_community_stats(spark):
    rows = {r["isbn"]: r for r in community.community_ratings(small_ratings(spark)).collect()}
    a = rows["080442957X"]
    assert a["bc_rating_count"] == 10
    assert a["bc_rating_avg"] == pytest.approx(8.0)
    assert a["bc_rating_median"] == pytest.approx(8.0)
    assert a["bc_rating_stddev"] == pytest.approx(1.054093, abs=1e-6)
    assert a["bc_rating_normalized"] == pytest.approx(4.0)
    assert set(rows) == {"080442957X", "0306406152"}


def test_master_rows(master):
    rows = {r["book_key"]: r for r in master.collect()}
    assert set(rows) == {"080442957X", "1111111111"}
    a, b = rows["080442957X"], rows["1111111111"]
    assert a["book_category"] == "Hidden Gem"
    assert a["rating_gap"] == pytest.approx(0.6)
    assert a["engagement_score"] == pytest.approx(6.8)
    assert b["book_category"] == "Average" and b["rating_gap"] is None
    assert b["engagement_score"] == pytest.approx(12.0)


def test_reports(master):
    order = [r["book_key"] for r in reports.top_engagement(master).orderBy("rank").collect()]
    assert order == ["1111111111", "080442957X"]
    fav = reports.community_favorites(master).collect()
    assert [r["book_key"] for r in fav] == ["080442957X"] and fav[0]["total_count"] == 1
    assert reports.hidden_gems(master).count() == 0
    summary = {r["metric"]: r["value"] for r in reports.executive_summary(master).collect()}
    assert summary["Hidden Gems Identified"] == 0
    bi_rows = {r["Metric"]: r["Value"] for r in bi.bi_summary(bi.bi_export(master)).collect()}
    assert bi_rows["Hidden Gems"] == 1
    assert bi_rows["UK Publisher Books"] == 1


def test_unknown_readers_drop_from_segments(spark):
    enriched = community.enrich_ratings(small_ratings(spark), community.clean_reader_profiles(small_profiles(spark)))
    # reader 101 is listed twice, so the rating fans out to two rows
    assert enriched.where(F.col("user_id") == 101).count() == 4
    demo = community.demographic_ratings(enriched, min_votes=1).collect()
    groups = {(r["isbn"], r["age_group"]) for r in demo}
    assert ("080442957X", "Unknown") in groups
    total = sum(r["rating_count"] for r in demo)
    known = enriched.where(F.col("age_group").isNotNull()).count()
    assert total == known


def test_audit_law(spark):
    raw = small_catalog(spark)
    m = {r["metric"]: r["value"] for r in catalog.catalog_audit(raw).collect()}
    assert m["rows_with_key"] == m["rows_bad_rating"] + m["duplicate_rows"] + m["final_rows"]
    assert m["initial_rows"] == 7 and m["final_rows"] == 4 and m["duplicate_rows"] == 1
    reasons = {r["book_id"]: r["reason"] for r in catalog.catalog_rejects(raw).collect()}
    assert reasons == {5: "duplicate", 6: "bad_rating", 7: "no_key"}


def test_empty_inputs(spark):
    empty_cat = small_catalog(spark).limit(0)
    assert catalog.clean_catalog(empty_cat).count() == 0
    m = {r["metric"]: r["value"] for r in catalog.catalog_audit(empty_cat).collect()}
    assert m["initial_rows"] == 0 and m["percent_removed"] is None
