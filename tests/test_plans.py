"""Physical plan shape: no Python in the hot path, pruned scans, no
single-task stages in the core jobs."""

import os

import pytest

from folioscope.plans import community_job, master_job
from tests.conftest import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "sf0.01")


def test_core_plans_have_no_python_or_single_partition(spark, d):
    for df in (master_job.master(spark, d), community_job.demographic(spark, d),
               community_job.reader_activity(spark, d)):
        text = plan_text(df)
        assert "Python" not in text and "ArrowEval" not in text
        assert "SinglePartition" not in text


def test_scans_are_pruned_and_filtered(spark, d):
    text = plan_text(community_job.community(spark, d))
    assert "ReadSchema: struct<isbn:string,rating:bigint>" in text
    assert "PushedFilters: [IsNotNull(rating), GreaterThan(rating,0)]" in text


def test_dedup_uses_group_limit_before_shuffle(spark, d):
    from folioscope.plans import catalog_job

    text = plan_text(catalog_job.books(spark, d))
    assert "WindowGroupLimit" in text


def test_no_nested_loop_or_cartesian_joins(spark, d):
    from folioscope.plans import bi_job, catalog_job

    for df in (master_job.community_favorites(spark, d), master_job.catalog_favorites(spark, d),
               master_job.isbn_coverage(spark, d), master_job.hidden_gem_threshold_grid(spark, d),
               community_job.enriched(spark, d), catalog_job.catalog_audit(spark, d),
               bi_job.gems_by_publisher(spark, d)):
        df.collect()
        text = plan_text(df)
        assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
