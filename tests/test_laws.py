"""Laws that tie the queries together, checked on the sf0.01 and odd tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from folioscope.operators import catalog, community, reports
from folioscope.operators.quantiles import exact_quantiles
from folioscope.operators.ranking import global_rank
from folioscope.plans import catalog_job, community_job, master_job, profile_job
from folioscope.sources import tables
from tests import duck
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def test_book_key_unique(spark, data_dir):
    books = catalog_job.books(spark, data_dir)
    assert books.count() == books.select("book_key").distinct().count()


def test_rejects_partition_catalog(spark, data_dir):
    raw = tables.catalog(spark, data_dir)
    assert catalog.catalog_rejects(raw).count() + catalog.clean_catalog(raw).count() == raw.count()


def test_rating_rejects_partition_ratings(spark, data_dir):
    r = tables.ratings(spark, data_dir)
    assert community.rating_rejects(r).count() + community.explicit_ratings(r).count() == r.count()


def test_item_stats_restrict_to_community(spark, data_dir):
    r = tables.ratings(spark, data_dir)
    stats = community.item_rating_stats(r).where("rating_count >= 10").select(
        "isbn", "rating_avg", "rating_count", "rating_stddev", "rating_median")
    comm = community.community_ratings(r).select(
        "isbn", "bc_rating_avg", "bc_rating_count", "bc_rating_stddev", "bc_rating_median")
    assert stats.exceptAll(comm).count() == 0 and comm.exceptAll(stats).count() == 0


def test_categories_partition_master_and_gems_are_gems(spark, data_dir):
    m = master_job.master(spark, data_dir).cache()
    freq = reports.category_frequencies(m).collect()
    assert sum(r["book_count"] for r in freq) == m.count()
    gems = reports.hidden_gems(m)
    gem_rows = gems.collect()
    category = {r["book_key"]: r["book_category"] for r in m.select("book_key", "book_category").collect()}
    assert all(category[r["book_key"]] == "Hidden Gem" for r in gem_rows)
    ranks = sorted(r["rank"] for r in gem_rows)
    assert ranks == list(range(1, len(ranks) + 1))
    grid = {(r["min_rating"], r["max_reviews"], r["min_votes"]): r["gem_count"]
            for r in reports.hidden_gem_threshold_grid(m).collect()}
    assert len(grid) == 27 and grid[(4.0, 500, 20)] == gems.count()


def test_bridge_counts_dominate(spark, data_dir):
    exact = community_job.community(spark, data_dir)
    stem = community_job.isbn_bridge_community(spark, data_dir)
    with_stem = exact.withColumn("stem", F.expr(
        "CASE WHEN length(isbn) = 13 THEN substr(isbn, 1, 12) ELSE concat('978', substr(isbn, 1, 9)) END"))
    bad = with_stem.join(stem.select("stem", F.col("bc_rating_count").alias("n")), "stem", "left").where(
        F.col("n").isNull() | (F.col("n") < F.col("bc_rating_count")))
    assert bad.count() == 0
    cov = master_job.isbn_coverage(spark, data_dir).first()
    assert cov["community_exact"] <= cov["community_stem"] and cov["exchange_exact"] <= cov["exchange_stem"]
    m = master_job.master(spark, data_dir).where(F.col("bc_rating").isNotNull()).select("book_key", "bc_rating_count")
    b = master_job.isbn_bridge_master(spark, data_dir).select("book_key", F.col("bc_rating_count").alias("n"))
    assert m.join(b, "book_key", "left").where(F.col("n").isNull() | (F.col("n") < F.col("bc_rating_count"))).count() == 0


def test_same_result_for_any_partition_count(spark, data_dir):
    r = tables.ratings(spark, data_dir)
    first = community.community_ratings(r).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = community.community_ratings(r.repartition(5)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(first) == sorted(second)


def test_global_rank_is_a_permutation_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("g"))
    ranked = global_rank(df, [F.col("g").desc(), F.col("k").asc()]).collect()
    got = [(r["g"], r["k"]) for r in sorted(ranked, key=lambda r: r["rank"])]
    assert got == sorted(((r["g"], r["k"]) for r in ranked), key=lambda t: (-t[0], t[1]))
    assert sorted(r["rank"] for r in ranked) == list(range(1, 5001))


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 50, size=997).astype(float).tolist() + [1.0, 2.0, 3.0, 10.0]
    df = spark.createDataFrame([("a", v) for v in vals[:-4]] + [("b", v) for v in vals[-4:]], "g string, value double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "value", (0.25, 0.5, 0.75)).collect()}
    for g, sample in (("a", vals[:-4]), ("b", vals[-4:])):
        for q in (25, 50, 75):
            assert got[g][f"q{q}"] == pytest.approx(np.quantile(sample, q / 100))
    assert (got["b"]["q25"], got["b"]["q50"], got["b"]["q75"]) == (1.75, 2.5, 4.75)


def test_describe_matches_duckdb(spark, data_dir):
    got = {(r["source"], r["column_name"]): r for r in profile_job.describe_numeric(spark, data_dir).collect()}
    con = duck.connect(data_dir)
    from folioscope.operators.duckdb_sql import num
    for col in ("average_rating", "num_pages", "ratings_count", "text_reviews_count"):
        exp = duck.run(con, f"""SELECT count(v), avg(v), stddev_samp(v), min(v), quantile_cont(v, 0.25),
            quantile_cont(v, 0.5), quantile_cont(v, 0.75), max(v) FROM (SELECT {num(col)} AS v FROM catalog_books)""")[0]
        row = got[("catalog", col)]
        actual = (row["count"], row["mean"], row["stddev"], row["min"], row["p25"], row["p50"], row["p75"], row["max"])
        for a, e in zip(actual, exp):
            assert (a is None and e is None) or a == pytest.approx(e, rel=1e-9)


def test_profile_matches_duckdb(spark, data_dir):
    rows = {(r["table_name"], r["column_name"]): r for r in profile_job.profile_inputs(spark, data_dir).collect()}
    approx = {(r["table_name"], r["column_name"]): r["approx_distinct"]
              for r in profile_job.approx_distinct_counts(spark, data_dir).collect()}
    con = duck.connect(data_dir)
    for t in duck.RAW:
        for (name,) in duck.run(con, f"SELECT column_name FROM (DESCRIBE {t})"):
            n, nulls, d = duck.run(con, f'SELECT count(*), count(*) - count("{name}"), count(DISTINCT "{name}") FROM {t}')[0]
            r = rows[(t, name)]
            assert (r["row_count"], r["null_count"], r["distinct_count"]) == (n, nulls, d)
            assert abs(approx[(t, name)] - d) <= 0.05 * d


def test_approx_queries_within_bounds(spark, data_dir):
    r = tables.ratings(spark, data_dir)
    e = community.explicit_ratings(r)
    exact = {x["isbn_clean"]: x["n"] for x in e.where("user_id IS NOT NULL").groupBy("isbn_clean").agg(
        F.count_distinct("user_id").alias("n")).collect()}
    est = {x["isbn"]: x["approx_readers"] for x in community_job.approx_readers_per_book(spark, data_dir).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())
    counts = sorted(e.groupBy("isbn_clean").count().collect(), key=lambda x: (-x["count"], x["isbn_clean"]))
    top = community_job.approx_top_isbns(spark, data_dir).orderBy("rank").collect()
    assert [(x["isbn"], x["est_count"]) for x in top] == [(c["isbn_clean"], float(c["count"])) for c in counts[:20]]
    books = catalog_job.books(spark, data_dir).select("goodreads_review_count").collect()
    vals = np.array(sorted(b[0] for b in books))
    n = len(vals)
    for q in catalog_job.approx_review_count_quantiles(spark, data_dir).collect():
        v = q["value"]
        assert v in set(vals.tolist())
        assert (vals <= v).sum() >= (q["quantile"] - 0.01) * n and (vals >= v).sum() >= (1 - q["quantile"] - 0.01) * n


def test_null_counts_listing(spark, data_dir):
    rows = profile_job.null_counts(spark, data_dir).collect()
    assert all(r["missing_count"] > 0 for r in rows)
    shape = {r["table_name"]: r for r in profile_job.profile_shape(spark, data_dir).collect()}
    assert shape["catalog_books"]["columns"].startswith("book_id:bigint, title:string")
    assert shape["reader_ratings"]["column_count"] == 5


def test_written_job_outputs_equal_lazy_plans(spark, data_dir):
    import tempfile

    from folioscope.plans.catalog_job import run_catalog_job
    from folioscope.plans.community_job import run_community_job
    from tests.conftest import assert_same_rows

    out = tempfile.mkdtemp(prefix="folioscope-jobs-")
    cat = run_catalog_job(spark, data_dir, out)
    raw = tables.catalog(spark, data_dir)
    assert_same_rows(cat["books"].collect(), catalog.clean_catalog(raw).collect())
    assert_same_rows(cat["catalog_rejects"].collect(), catalog.catalog_rejects(raw).collect())
    com = run_community_job(spark, data_dir, out)
    r = tables.ratings(spark, data_dir)
    assert_same_rows(com["community_ratings"].collect(), community.community_ratings(r).collect())
    assert_same_rows(com["demographic_ratings"].collect(), community_job.demographic(spark, data_dir).collect())
    assert_same_rows(com["community_audit"].collect(), community_job.community_audit(spark, data_dir).collect())
