"""Streaming and incremental jobs equal the batch definitions."""

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from folioscope.operators import community
from folioscope.operators.master import build_master
from folioscope.plans import catalog_job, incremental_job, master_job
from folioscope.sources import tables
from folioscope.streaming import incremental, state_tables
from folioscope.streaming.community_stream import run_community_stream
from folioscope.streaming.daily_activity import run_daily_activity_stream
from folioscope.streaming.dedupe import run_dedupe_stream
from tests.conftest import assert_same_rows, data_root


def feed(spark, ratings, slices=4):
    """Write ratings as arrival-ordered files, one write per slice."""
    folder = tempfile.mkdtemp(prefix="folioscope-feed-")
    n = ratings.count()
    # Test-sized input, so one ordered window is fine here.
    ordered = ratings.withColumn("_pos", F.row_number().over(
        Window.orderBy("received_at", "user_id", "isbn", "rating")))
    for i in range(slices):
        lo, hi = i * n // slices, (i + 1) * n // slices
        ordered.where((F.col("_pos") > lo) & (F.col("_pos") <= hi)).drop("_pos").coalesce(1).write.mode(
            "append").parquet(folder)
    return folder


def small_ratings(spark):
    d = os.path.join(data_root(), "sf0.001")
    return tables.ratings(spark, d)


def test_stream_community_equals_batch_and_resumes(spark):
    r = small_ratings(spark)
    src = feed(spark, r)
    work = tempfile.mkdtemp(prefix="folioscope-stream-")
    got = run_community_stream(spark, src, work).collect()
    assert_same_rows(got, community.community_ratings(r).collect())
    again = run_community_stream(spark, src, work).collect()
    assert_same_rows(again, got)


def test_daily_activity_equals_batch(spark):
    r = small_ratings(spark)
    src = feed(spark, r)
    got = run_daily_activity_stream(spark, src, tempfile.mkdtemp(prefix="folioscope-daily-"))
    on_time = community.explicit_ratings(r).where(
        F.col("rated_at").isNotNull() & (F.col("received_at") <= F.col("rated_at") + F.expr("INTERVAL 7 days")))
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("rated_at") / 86400).cast("int"))
    want = on_time.groupBy(utc_day.alias("activity_date"),
                           F.col("isbn_clean").alias("isbn")).agg(F.count(F.lit(1)).alias("rating_count"),
                                                                   F.avg("rating").alias("avg_rating"))
    assert_same_rows(got.collect(), want.collect())


def test_dedupe_keeps_one_copy(spark):
    r = small_ratings(spark)
    doubled = r.unionByName(r.limit(50))
    got = run_dedupe_stream(spark, feed(spark, doubled), tempfile.mkdtemp(prefix="folioscope-dedupe-"))
    assert_same_rows(got.collect(), doubled.distinct().collect())


def test_dedupe_writes_a_day_into_one_file(spark):
    rows = [(user, "0306406152", 5, None, dt.datetime(2024, 1, 1 + user % 2, 12)) for user in range(100)]
    work = tempfile.mkdtemp(prefix="folioscope-dedupe-")
    source = tempfile.mkdtemp(prefix="folioscope-feed-")
    spark.createDataFrame(rows, tables.RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert run_dedupe_stream(spark, source, work).count() == 100
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(spark.read.parquet(f"{work}/clean_ratings").inputFiles()) == 2


def test_incremental_community_equals_rebuild_and_is_idempotent(spark):
    d = os.path.join(data_root(), "sf0.01")
    r = tables.ratings(spark, d)
    cutoff = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    before, after = incremental_job._split(r, cutoff)
    state = tempfile.mkdtemp(prefix="folioscope-inc-")
    incremental.merge_ratings(spark, state, before, "before")
    incremental.merge_ratings(spark, state, after, "after")
    first = incremental.community_table(spark, state).collect()
    changed = incremental.merge_ratings(spark, state, after, "after")
    assert changed.count() == 0
    assert_same_rows(incremental.community_table(spark, state).collect(), first)
    assert_same_rows(community.community_ratings(r).collect(), first)


def test_incremental_master_equals_rebuild(spark):
    d = os.path.join(data_root(), "sf0.01")
    got = incremental_job.incremental_master_refresh(spark, d).collect()
    assert_same_rows(got, master_job.master(spark, d).collect())


def rating(user, rated, received, isbn="0306406152"):
    """One explicit rating, made up for the test."""
    return user, isbn, 8, rated, received


def test_streams_keep_rows_whatever_their_order(spark):
    utc = dt.timezone.utc
    day = lambda *d: dt.datetime(*d, tzinfo=utc)
    batches = [
        [rating(1, day(2030, 1, 1), day(2024, 1, 2)), rating(2, day(2024, 1, 1), day(2024, 1, 2))],
        [rating(3, day(2024, 1, 1), day(2024, 1, 3)), rating(4, day(2023, 12, 30), day(2024, 1, 1))],
        [rating(2, day(2024, 1, 1), day(2024, 1, 2)), rating(5, day(2023, 12, 30), day(2023, 12, 31))],
    ]
    src, works = tempfile.mkdtemp(prefix="folioscope-order-"), [tempfile.mkdtemp(prefix="folioscope-work-") for _ in range(2)]
    for rows in batches:  # each call finds the files that came since the last one
        spark.createDataFrame(rows, tables.RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        daily, firsts = run_daily_activity_stream(spark, src, works[0]), run_dedupe_stream(spark, src, works[1])
    assert sum(r.rating_count for r in daily.collect()) == 6
    assert sorted(r.user_id for r in firsts.collect()) == [1, 2, 3, 4, 5]


def test_stopped_refresh_is_finished_by_the_next(spark):
    d = os.path.join(data_root(), "sf0.001")
    r = tables.ratings(spark, d)
    books = catalog_job.books(spark, d)
    before, after = incremental_job._split(r, incremental_job.CUTOFF)
    state = tempfile.mkdtemp(prefix="folioscope-stop-")
    incremental.merge_ratings(spark, state, before, "before")
    incremental.write_master(spark, state, books)
    incremental.merge_ratings(spark, state, after, "after")  # stops before master is refreshed
    assert incremental.merge_ratings(spark, state, after, "after").count() == 0
    want = build_master(books, community.community_ratings(r)).collect()
    assert_same_rows(incremental.refresh_master(spark, state, books).collect(), want)
    assert incremental.held_version(incremental.master_state(spark, state)) == incremental.community_state(spark, state).current().number
    assert_same_rows(incremental.refresh_master(spark, state, books).collect(), want)


def test_batches_count_once_when_buckets_split(spark, monkeypatch):
    monkeypatch.setattr(state_tables.KeyedTable.__init__, "__defaults__", (40,))
    r = small_ratings(spark)
    before, after = incremental_job._split(r, incremental_job.CUTOFF)
    state = tempfile.mkdtemp(prefix="folioscope-split-")
    incremental.merge_ratings(spark, state, before, "before")
    assert incremental.merge_ratings(spark, state, before, "before").count() == 0
    incremental.merge_ratings(spark, state, after, "after")
    assert incremental.merge_ratings(spark, state, before.unionByName(after), "after").count() == 0
    assert len(incremental.community_state(spark, state).current().buckets) > 4
    assert_same_rows(incremental.community_table(spark, state).collect(), community.community_ratings(r).collect())
