"""BI export job and the dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from folioscope.operators import bi
from folioscope.plans import master_job
from folioscope.sources.stage import read_stage, write_report


def run_bi_job(spark: SparkSession, stage_dir: str) -> dict:
    """Read master and write the extract, its summary and the publisher sheet, as
    CSV too."""
    master = read_stage(spark, stage_dir, "master", required=True)
    extract = write_report(bi.bi_export(master), stage_dir, "bi_extract")
    return {
        "bi_extract": extract,
        "bi_summary": write_report(bi.bi_summary(extract), stage_dir, "bi_summary"),
        "publisher_performance": write_report(bi.publisher_performance(extract), stage_dir, "publisher_performance"),
    }


def bi_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.bi_export(master_job.master(spark, data_dir))


def bi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.bi_summary(bi_export(spark, data_dir))


def publisher_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.publisher_performance(bi_export(spark, data_dir))


def publisher_category_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.publisher_category_engagement(bi_export(spark, data_dir))


def rating_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.rating_scatter(bi_export(spark, data_dir))


def hidden_gem_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.hidden_gem_table(bi_export(spark, data_dir))


def gems_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi.gems_by_publisher(master_job.master(spark, data_dir))
