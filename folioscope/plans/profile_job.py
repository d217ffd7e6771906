"""Profiling queries over the four raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from folioscope.operators import profiling
from folioscope.plans import community_job
from folioscope.sources import tables


def raw_tables(spark: SparkSession, data_dir: str) -> dict:
    return {name: tables.read_raw(spark, data_dir, name) for name in tables.RAW_TABLES}


def profile_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_inputs(raw_tables(spark, data_dir))


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_shape(raw_tables(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(raw_tables(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_counts(raw_tables(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_numeric(
        tables.catalog(spark, data_dir), tables.profiles(spark, data_dir), community_job.community(spark, data_dir)
    )
