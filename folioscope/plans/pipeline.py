"""The whole job chain, stage publishing and stage reloads.

``run_pipeline`` runs every stage in order - profiling, catalog cleaning,
community cleaning, master, analysis reports, BI export - each stage
reading what the previous one wrote. Outputs of one run go to a fresh
attempt folder; only when every stage has succeeded are they added to the
manifest, which lists the current outputs and their row counts. A failed run
therefore never replaces the published outputs, and its own attempt
folder is removed. What a killed run leaves is in no manifest, so no reader
finds it.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.operators import profiling
from folioscope.operators.catalog import clean_catalog as _clean_catalog
from folioscope.operators.community import clean_reader_profiles, community_ratings, demographic_ratings, enrich_ratings
from folioscope.plans.analysis_job import run_analysis_job
from folioscope.plans.bi_job import run_bi_job
from folioscope.plans.catalog_job import run_catalog_job
from folioscope.plans.community_job import run_community_job
from folioscope.plans.master_job import master as _master, run_master_job
from folioscope.plans.profile_job import raw_tables
from folioscope.schemas import STAGE_SCHEMAS
from folioscope.sources import tables
from folioscope.sources.delimited import read_csv, write_csv
from folioscope.sources.stage import publish, publish_tables as _publish, read_stage, stage_path, write_stage
from folioscope.sources.workspace import new_run_dir, standing_dir

OUTPUTS = (
    "books", "community_ratings", "users", "enriched_ratings", "demographic_ratings", "master",
    "uk_publisher_performance", "rating_comparison", "hidden_gems", "demographic_insights",
    "executive_summary", "bi_extract", "bi_summary", "publisher_performance",
)


class StageFailed(RuntimeError):
    """A pipeline stage failed; nothing of the run was published."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage {stage!r} failed: {cause}")
        self.stage = stage


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def run_pipeline(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run every stage into a new attempt folder under ``out_dir`` and, on
    success, publish it through ``out_dir/manifest``. Returns its manifest
    lines (output_name, row_count)."""
    attempt = f"{out_dir.rstrip('/')}/attempts/{uuid.uuid4().hex[:12]}"
    stages = [
        ("profile_inputs", lambda: write_stage(profiling.profile_inputs(raw_tables(spark, data_dir)), attempt,
                                               "input_profile")),
        ("clean_catalog", lambda: run_catalog_job(spark, data_dir, attempt)),
        ("clean_community", lambda: run_community_job(spark, data_dir, attempt)),
        ("build_master", lambda: run_master_job(spark, attempt)),
        ("analysis_reports", lambda: run_analysis_job(spark, attempt)),
        ("bi_export", lambda: run_bi_job(spark, attempt)),
        ("publish", lambda: publish(spark, out_dir, attempt, OUTPUTS)),
    ]
    for name, run in stages:
        try:
            result = run()
        except Exception as exc:
            _remove_own_folder(spark, attempt)
            raise StageFailed(name, exc) from exc
    return result


def run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole pipeline; a rerun replaces the outputs of earlier runs over the
    same tables."""
    return run_pipeline(spark, data_dir, standing_dir(spark, "run_all", data_dir))


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish books, community_ratings, users and demographic_ratings as
    SQL-queryable tables; returns their row counts."""
    ratings = tables.ratings(spark, data_dir)
    users = clean_reader_profiles(tables.profiles(spark, data_dir))
    staged = {
        "books": _clean_catalog(tables.catalog(spark, data_dir)),
        "community_ratings": community_ratings(ratings),
        "users": users,
        "demographic_ratings": demographic_ratings(enrich_ratings(ratings, users)),
    }
    return _publish(staged, standing_dir(spark, "published", data_dir))


def reload_stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master job's inputs, then reload the stage tables the later
    jobs read: required ones must exist, missing optional ones come back
    empty with their schema. Returns (table_name, required, found, row_count)."""
    stage_dir = new_run_dir(spark, "reload")
    write_stage(_clean_catalog(tables.catalog(spark, data_dir)), stage_dir, "books")
    write_stage(community_ratings(tables.ratings(spark, data_dir)), stage_dir, "community_ratings")
    plan = (("books", True), ("community_ratings", False), ("users", False), ("demographic_ratings", False))
    frames = []
    for name, required in plan:
        df = read_stage(spark, stage_dir, name, required=required)
        found = bool(df.inputFiles())
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(required).alias("required"),
                F.lit(found).alias("found"), "row_count",
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write master as the CSV hand-off folder (twice, the second replacing
    the first) and return it read back with the master types."""
    out = new_run_dir(spark, "report_csv")
    path = stage_path(out, "master_csv")
    master = write_stage(_master(spark, data_dir), out, "master")
    write_csv(master, path)
    write_csv(master, path)
    return read_csv(spark, path, STAGE_SCHEMAS["master"])
