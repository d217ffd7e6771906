"""Erased readers leave no trace in the stage tables."""

import tempfile

from folioscope.plans import catalog_job, community_job, erasure_job, master_job
from folioscope.sources.stage import write_stage
from folioscope.sources.tables import PROFILES_SCHEMA, table_path
from tests.conftest import assert_same_rows
from tests.fixtures import small_catalog, small_exchange, small_profiles, small_ratings

TABLES = ("users", "enriched_ratings", "demographic_ratings", "community_ratings", "rating_rejects", "community_audit",
          "master", "master_summary", "category_frequencies", "top_engagement")


def build(spark, ratings, profiles):
    raw, stage = (tempfile.mkdtemp(prefix="folioscope-erase-") for _ in range(2))
    for name, df in {"catalog_books": small_catalog(spark), "exchange_books": small_exchange(spark),
                     "reader_ratings": ratings, "reader_profiles": profiles}.items():
        df.write.parquet(table_path(raw, name))
    write_stage(catalog_job.books(spark, raw), stage, "books")
    community_job.run_community_job(spark, raw, stage)
    master_job.run_master_job(spark, stage)
    return raw, stage


def test_tables_are_as_if_built_without_the_readers(spark):
    # Made-up readers: 103 is young in one of two rows; nobody knows who the last is.
    more = [(103, "leeds, england", "12"), (103, "leeds, england", "44"), (104, "york, england", "16"), (None, "rome, italy", "11")]
    profiles = small_profiles(spark).unionByName(spark.createDataFrame(more, PROFILES_SCHEMA))
    ratings = small_ratings(spark)
    raw, stage = build(spark, ratings, profiles)
    changes = erasure_job.erase_from_stage(spark, raw, stage)
    assert_same_rows(changes.collect(), [("080442957X", 10, 9, 4.0, None), ("0306406152", 10, 9, 4.0, None)])

    others = "user_id is null or user_id != 103"
    _, expected = build(spark, ratings.where(others), profiles.where(others))
    for name in TABLES:
        assert_same_rows(spark.read.parquet(f"{stage}/{name}").collect(), spark.read.parquet(f"{expected}/{name}").collect())

    before = {name: sorted(spark.read.parquet(f"{stage}/{name}").inputFiles()) for name in TABLES}
    assert erasure_job.erase_from_stage(spark, raw, stage).collect() == []
    assert before == {name: sorted(spark.read.parquet(f"{stage}/{name}").inputFiles()) for name in TABLES}
