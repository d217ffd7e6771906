"""Master dataset job and the reports built directly on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.operators import models, monitoring, reports, selection, works
from folioscope.operators.bridge import bridged_master, isbn_coverage as _coverage, stem_community_ratings
from folioscope.operators.community import clean_exchange_books
from folioscope.sources import tables
from folioscope.sources.delivered import import_files
from folioscope.operators.master import build_master as _build_master
from folioscope.plans import catalog_job, community_job
from folioscope.sources.stage import read_stage, write_stage
from folioscope.sources.workspace import new_run_dir, standing_dir


def run_master_job(spark: SparkSession, stage_dir: str) -> dict:
    """Read books (required) and community_ratings (optional: empty when
    missing), write ``master`` and its headline reports under ``stage_dir``."""
    books = read_stage(spark, stage_dir, "books", required=True)
    community = read_stage(spark, stage_dir, "community_ratings", required=False)
    master = write_stage(_build_master(books, community), stage_dir, "master")
    return {
        "master": master,
        "master_summary": write_stage(reports.master_summary(master), stage_dir, "master_summary"),
        "category_frequencies": write_stage(
            reports.category_frequencies(master), stage_dir, "category_frequencies"
        ),
        "top_engagement": write_stage(reports.top_engagement(master), stage_dir, "top_engagement"),
    }


def build_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean both sources into stage tables, then build and write master."""
    stage_dir = new_run_dir(spark, "build_master")
    write_stage(catalog_job.books(spark, data_dir), stage_dir, "books")
    write_stage(community_job.community(spark, data_dir), stage_dir, "community_ratings")
    return run_master_job(spark, stage_dir)["master"]


def build_master_from_files(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Import a delivered catalog and ratings, given by table name, and build
    master from them."""
    raw_dir = new_run_dir(spark, "delivered")
    import_files(spark, files, raw_dir)
    return build_master(spark, raw_dir)


def master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master as one lazy plan from the raw tables, for derived reports."""
    return _build_master(catalog_job.books(spark, data_dir), community_job.community(spark, data_dir))


def master_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.master_summary(master(spark, data_dir))


def top_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_engagement(master(spark, data_dir))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_frequencies(master(spark, data_dir))


def community_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.community_favorites(master(spark, data_dir))


def catalog_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.catalog_favorites(master(spark, data_dir))


def top_uk_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_uk_publishers(reports.uk_publisher_performance(master(spark, data_dir)))


def author_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.author_rollup(master(spark, data_dir))


def hidden_gem_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hidden_gem_threshold_grid(master(spark, data_dir))


def gems_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.gems_by_age_group(master(spark, data_dir), community_job.demographic(spark, data_dir))


def age_group_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.age_group_frequencies(community_job.users(spark, data_dir))


def country_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_frequencies(community_job.users(spark, data_dir))


def isbn_bridge_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return bridged_master(catalog_job.books(spark, data_dir), tables.ratings(spark, data_dir))


def isbn_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = tables.ratings(spark, data_dir)
    return _coverage(
        catalog_job.books(spark, data_dir),
        community_job.community(spark, data_dir),
        stem_community_ratings(ratings),
        clean_exchange_books(tables.exchange(spark, data_dir)),
    )


def priority_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.priority_books(master(spark, data_dir))


def gem_reader_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.gem_reader_overlap(build_master(spark, data_dir), tables.ratings(spark, data_dir))


def missing_catalog_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.missing_catalog_books(
        tables.catalog(spark, data_dir), tables.exchange(spark, data_dir),
        stem_community_ratings(tables.ratings(spark, data_dir)))


def gem_edition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return works.gem_edition_check(master(spark, data_dir), catalog_job.books(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return works.series_gaps(tables.catalog(spark, data_dir), tables.exchange(spark, data_dir))


def publisher_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return works.publisher_market_reach(community_job.enriched(spark, data_dir), catalog_job.books(spark, data_dir))


def catalog_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per reason. Each run's counts are kept with its time in the
    job's standing folder, beside those of earlier runs."""
    counts = write_stage(monitoring.quarantine_summary(tables.catalog(spark, data_dir), tables.ratings(spark, data_dir)),
                         new_run_dir(spark, "quarantine"), "quarantine_summary")
    counts.withColumn("run_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
        standing_dir(spark, "quarantine_history", data_dir))
    return counts


def recommend_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.recommend_books(tables.ratings(spark, data_dir))


def predict_community_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.predict_community_rating(catalog_job.books(spark, data_dir), master(spark, data_dir))
