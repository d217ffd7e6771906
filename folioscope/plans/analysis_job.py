"""Analysis job: the five reports over master and the executive summary."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.operators import bi, reports
from folioscope.plans import catalog_job, community_job, master_job
from folioscope.sources.delimited import filled_fields, write_csv
from folioscope.sources.stage import read_stage, stage_path, write_report, write_stage
from folioscope.sources.workspace import new_run_dir, standing_dir


def run_analysis_job(spark: SparkSession, stage_dir: str) -> dict:
    """Read master (required) and demographic_ratings (optional) from
    ``stage_dir`` and write the reports next to them, as CSV too."""
    master = read_stage(spark, stage_dir, "master", required=True)
    demographic = read_stage(spark, stage_dir, "demographic_ratings", required=False)
    out = {
        "uk_publisher_performance": reports.uk_publisher_performance(master),
        "rating_comparison": reports.rating_comparison(master),
        "hidden_gems": reports.hidden_gems(master),
        "demographic_insights": reports.age_group_preferences(demographic),
        "executive_summary": reports.executive_summary(master),
    }
    return {name: write_report(df, stage_dir, name) for name, df in out.items()}


def analysis_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build master, run the analysis job and return the executive summary."""
    stage_dir = new_run_dir(spark, "analysis")
    catalog_job.run_catalog_job(spark, data_dir, stage_dir, quarantine=False)
    community_job.run_community_job(spark, data_dir, stage_dir, quarantine=False)
    master_job.run_master_job(spark, stage_dir)
    return run_analysis_job(spark, stage_dir)["executive_summary"]


def deliver_csv_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the CSV reports and BI extract that other tools read, in the job's
    standing folder. Returns what each report's files hold, read back."""
    stage_dir, out = new_run_dir(spark, "csv_reports"), standing_dir(spark, "csv_reports", data_dir)
    master = write_stage(master_job.master(spark, data_dir), stage_dir, "master")
    delivered = {
        "uk_publisher_performance": reports.uk_publisher_performance(master).drop("rank"),
        "demographic_insights": reports.age_group_preferences(community_job.demographic(spark, data_dir)).drop("rank"),
        "executive_summary": reports.executive_summary(master),
        "rating_comparison": reports.rating_comparison(master),
        "hidden_gems": reports.hidden_gem_rows(master),
    }
    write_csv(bi.bi_export(master), stage_path(out, "bi_extract"))
    held = []
    for name, report in delivered.items():
        write_csv(report, stage_path(out, name))
        held.append(filled_fields(spark, stage_path(out, name)).select(F.lit(name).alias("report"), "*"))
    return reduce(DataFrame.unionByName, held)


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return write_stage(df, new_run_dir(spark, name), name)


def rating_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved rating-gap report, written and read back."""
    return _written(spark, reports.rating_comparison(master_job.master(spark, data_dir)), "rating_comparison")


def hidden_gems(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hidden-gems report, written and read back."""
    return _written(spark, reports.hidden_gems(master_job.master(spark, data_dir)), "hidden_gems")


def uk_publisher_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UK publisher report, written and read back."""
    return _written(
        spark, reports.uk_publisher_performance(master_job.master(spark, data_dir)), "uk_publisher_performance"
    )


def age_group_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demographic insights report, written and read back."""
    return _written(
        spark, reports.age_group_preferences(community_job.demographic(spark, data_dir)), "demographic_insights"
    )
