"""Operators accept empty inputs and return empty, typed results."""

import tempfile

from pyspark.sql import functions as F

from folioscope.operators import bi, community, reports
from folioscope.operators.master import build_master
from folioscope.operators.quantiles import exact_quantiles
from folioscope.operators.ranking import global_rank
from folioscope.schemas import BOOKS, COMMUNITY
from folioscope.streaming import incremental
from tests.fixtures import small_ratings


def test_global_rank_of_nothing(spark):
    empty = spark.range(0).withColumn("k", F.col("id") * 2)
    out = global_rank(empty, [F.col("k").asc()])
    assert out.count() == 0 and "rank" in out.columns


def test_quantiles_of_nothing(spark):
    empty = spark.createDataFrame([], "g string, value double")
    assert exact_quantiles(empty, ["g"], "value", (0.5,)).count() == 0


def test_reports_over_empty_master(spark):
    master = build_master(spark.createDataFrame([], BOOKS), spark.createDataFrame([], COMMUNITY))
    assert master.count() == 0
    assert reports.hidden_gems(master).count() == 0
    assert reports.uk_publisher_performance(master).count() == 0
    summary = {r["metric"]: r["value"] for r in reports.executive_summary(master).collect()}
    assert summary["Total Books"] == 0 and summary["Average Community Rating"] is None
    assert bi.hidden_gem_table(bi.bi_export(master)).count() == 0
    grid = reports.hidden_gem_threshold_grid(master).collect()
    assert len(grid) == 27 and all(r["gem_count"] == 0 for r in grid)


def test_merging_an_empty_batch_changes_nothing(spark):
    state = tempfile.mkdtemp(prefix="folioscope-empty-")
    r = small_ratings(spark)
    incremental.merge_ratings(spark, state, r, "first")
    before = sorted(incremental.community_table(spark, state).collect())
    changed = incremental.merge_ratings(spark, state, r.limit(0), "empty")
    assert changed.count() == 0
    assert sorted(incremental.community_table(spark, state).collect()) == before
    assert sorted(before) == sorted(community.community_ratings(r).collect())
