"""Gem alerts are the same however the stream is cut, stopped or repeated."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from folioscope.operators.catalog import clean_catalog
from folioscope.sources.tables import RATINGS_SCHEMA
from folioscope.streaming import gem_alerts
from tests.fixtures import T0, small_catalog
from tests.test_plans import plan_text

A, D, POPULAR = "080442957X", "9780306406157", "1111111111"


def at(minute):
    return T0 + dt.timedelta(minutes=minute)


def rating_rows():
    """Made-up ratings: A is a gem at minute 19 and falls below later; D reaches 20
    ratings at minute 30, when three come at once and only all of them make a gem."""
    rows = [(i, A, 8, T0, at(i)) for i in range(20)] + [(i, A, 1, T0, at(40 + i)) for i in range(5)]
    rows += [(i, D, 8, T0, at(i)) for i in range(18)] + [(50, D, 7, T0, at(30)), (51, D, 7, T0, at(30)), (52, D, 10, T0, at(30))]
    rows += [(i, POPULAR, 10, T0, at(i)) for i in range(30)] + [(1, None, 9, T0, at(3)), (1, A, 0, T0, at(4))]
    return sorted(rows, key=lambda r: r[4])


def write(spark, rows, size, folder):
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def alerts(df):
    return sorted((r.book_key, r.became_gem_at.replace(tzinfo=dt.timezone.utc), r.bc_rating_count, r.bc_rating)
                  for r in df.collect())


@pytest.fixture(scope="module")
def books(spark):
    return clean_catalog(small_catalog(spark))


@pytest.mark.parametrize("size", [30, 200])
def test_alerts_do_not_depend_on_batches(spark, books, size):
    source, work = (tempfile.mkdtemp(prefix="folioscope-gems-") for _ in range(2))
    write(spark, rating_rows(), size, source)
    got = alerts(gem_alerts.run_gem_alert_stream(spark, source, work, books))
    keys = {r.isbn: r.book_key for r in books.collect()}
    assert got == sorted([(keys[A], at(19), 20, 4.0), (keys[D], at(30), 21, (18 * 8 + 24) / 21 / 2)])


def test_a_moment_cut_in_two_and_a_stop(spark, books):
    source, work = (tempfile.mkdtemp(prefix="folioscope-gems-") for _ in range(2))
    rows = rating_rows()
    cut = next(i for i, r in enumerate(rows) if r[4] == at(30)) + 2
    write(spark, rows[:cut], cut, source)
    first = alerts(gem_alerts.run_gem_alert_stream(spark, source, work, books))
    assert [a[2] for a in first] == [20]
    write(spark, rows[cut:], 100, source)
    both = alerts(gem_alerts.run_gem_alert_stream(spark, source, work, books))
    assert len(both) == 2 and sorted(a[2] for a in both) == [20, 21]
    # The last batch comes again, as after a failure.
    gem_alerts.add_batch(spark.createDataFrame(rows[cut:], RATINGS_SCHEMA), 1, gem_alerts.little_reviewed(books), work)
    assert alerts(gem_alerts.gem_alerts(spark, work, books)) == both


def test_no_ratings(spark, books):
    source, work = (tempfile.mkdtemp(prefix="folioscope-gems-") for _ in range(2))
    spark.createDataFrame([], RATINGS_SCHEMA).write.mode("append").parquet(source)
    assert gem_alerts.run_gem_alert_stream(spark, source, work, books).collect() == []


def test_ratings_of_other_books_leave_before_they_are_summed(spark, books):
    ratings = spark.createDataFrame(rating_rows(), RATINGS_SCHEMA)
    found = gem_alerts.moments(ratings, books.where(F.col("isbn") == D))
    assert sorted((r.isbn, r.n, r.total) for r in found.collect())[-1] == (D, 3, 24)
    assert {r.isbn for r in found.collect()} == {D}
    lines = plan_text(found).splitlines()
    join = next(i for i, line in enumerate(lines) if "LeftSemi" in line)
    assert any("HashAggregate" in line and "received_at" in line for line in lines[:join])
