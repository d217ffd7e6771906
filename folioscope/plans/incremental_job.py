"""Incremental refresh jobs: merge ratings received after a cutoff into
state built from the earlier ones, instead of recomputing everything."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.plans import catalog_job
from folioscope.sources import tables
from folioscope.sources.stage import write_stage
from folioscope.sources.workspace import new_run_dir
from folioscope.streaming import incremental

CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def _split(ratings: DataFrame, cutoff: dt.datetime):
    at_cutoff = F.lit(cutoff)
    # received_at is never null, so the two filters partition the rows.
    return ratings.where(F.col("received_at") < at_cutoff), ratings.where(F.col("received_at") >= at_cutoff)


def incremental_community_refresh(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Build community state from rows received before ``cutoff``, then merge
    the later rows; the result equals a full rebuild."""
    state = new_run_dir(spark, "incremental_community")
    before, after = _split(tables.ratings(spark, data_dir), cutoff)
    incremental.merge_ratings(spark, state, before, "before")
    incremental.merge_ratings(spark, state, after, "after")
    return incremental.community_table(spark, state)


def incremental_master_refresh(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Build master against community ratings from rows received before
    ``cutoff``, merge the later rows and upsert the master rows they change."""
    state = new_run_dir(spark, "incremental_master")
    books = write_stage(catalog_job.books(spark, data_dir), state, "books")
    before, after = _split(tables.ratings(spark, data_dir), cutoff)
    incremental.merge_ratings(spark, state, before, "before")
    incremental.write_master(spark, state, books)
    incremental.merge_ratings(spark, state, after, "after")
    return incremental.refresh_master(spark, state, books)
