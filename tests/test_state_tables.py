"""Keyed tables hold what a dictionary would, and survive being stopped."""

import random
import tempfile

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from folioscope.operators import community
from folioscope.plans import incremental_job
from folioscope.streaming import incremental
from folioscope.streaming.dedupe import run_dedupe_stream, stored_rows
from folioscope.streaming.state_tables import KeyedTable
from tests.conftest import assert_same_rows
from tests.test_streaming import feed, small_ratings

SCHEMA = StructType([StructField("name", StringType()), StructField("n", LongType())])


def new_table(spark, rows_per_bucket=50):
    return KeyedTable(spark, tempfile.mkdtemp(prefix="folioscope-keyed-"), SCHEMA, ["name"], rows_per_bucket)


def held(table):
    rows = [tuple(r) for r in table.rows().collect()]
    assert len(rows) == len({name for name, _ in rows})
    return dict(rows)


def test_updates_equal_a_dictionary_and_buckets_follow_the_size(spark):
    draw, table, want = random.Random(4), new_table(spark), {}
    for step, size in enumerate((10, 60, 400, 900, 5)):
        updates = {f"k{draw.randrange(1500)}": step for _ in range(size)}
        deletes = draw.sample(sorted(want), len(want) // 10)
        table.upsert(spark.createDataFrame(list(updates.items()), SCHEMA), f"batch{step}",
                     deletes=spark.createDataFrame([(k,) for k in deletes], "name string"))
        want = {k: v for k, v in want.items() if k not in deletes} | updates
        assert held(table) == want
        version = table.current()
        assert max(b.n_rows for b in version.buckets) <= 50 and sum(b.n_rows for b in version.buckets) == len(want)
        assert len(version.buckets) >= len(want) / 50
    assert version.labels == tuple(f"batch{i}" for i in range(5))


def test_small_updates_leave_other_buckets_alone(spark):
    table = new_table(spark)
    table.upsert(spark.createDataFrame([(f"k{i}", i) for i in range(1000)], SCHEMA))
    before = table.current()
    table.upsert(spark.createDataFrame([("k1", -1)], SCHEMA))
    after = table.current()
    assert len(set(before.buckets) - set(after.buckets)) == 1
    assert table.rows(since=before.number).count() < 60 and table.matching(spark.createDataFrame([("k1",)], "name string")).first().n == -1


def test_a_job_stopped_before_the_switch_loses_nothing(spark, monkeypatch):
    table = new_table(spark)
    table.upsert(spark.createDataFrame([(f"k{i}", i) for i in range(200)], SCHEMA), "first")
    before, update = held(table), spark.createDataFrame([(f"k{i}", -i) for i in range(100, 300)], SCHEMA)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_switch", stop)
        with pytest.raises(KeyboardInterrupt):
            table.upsert(update, "second")
    assert held(table) == before and table.current().labels == ("first",)
    table.upsert(update, "second")
    assert held(table) == before | {f"k{i}": -i for i in range(100, 300)}


def test_a_merge_stopped_before_the_switch_is_repeated_whole(spark, monkeypatch):
    ratings = small_ratings(spark)
    before, after = incremental_job._split(ratings, incremental_job.CUTOFF)
    state = tempfile.mkdtemp(prefix="folioscope-merge-")
    incremental.merge_ratings(spark, state, before, "before")
    old = incremental.community_table(spark, state).collect()
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_switch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.merge_ratings(spark, state, after, "after")
    assert_same_rows(incremental.community_table(spark, state).collect(), old)
    assert incremental.merge_ratings(spark, state, after, "after").count() > 0
    assert_same_rows(incremental.community_table(spark, state).collect(), community.community_ratings(ratings).collect())


def test_empty_tables_and_updates(spark):
    table = new_table(spark)
    assert held(table) == {}
    table.upsert(spark.createDataFrame([], SCHEMA), "nothing")
    assert held(table) == {} and table.current().labels == ("nothing",)


def test_duplicate_removal_reads_only_the_days_of_a_batch(spark):
    ratings, work = small_ratings(spark), tempfile.mkdtemp(prefix="folioscope-days-")
    run_dedupe_stream(spark, feed(spark, ratings), work)
    stored = stored_rows(f"{work}/clean_ratings", ratings.where("received_at >= '2024-03-01' and received_at < '2024-03-05'"))
    scan = stored._jdf.queryExecution().executedPlan().toString()
    assert "received_day" in scan.split("PartitionFilters: [")[1].split("]")[0]
    assert 0 < stored.select("received_day").distinct().count() <= 4
