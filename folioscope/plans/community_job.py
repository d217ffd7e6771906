"""Community cleaning job and rating-level queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.operators import community as ops
from folioscope.operators import adjusted, monitoring, profiling, rating_stats, sketches
from folioscope.operators.bridge import stem_community_ratings
from folioscope.sources import tables
from folioscope.sources.stage import write_stage
from folioscope.sources.workspace import new_run_dir


def run_community_job(spark: SparkSession, data_dir: str, out_dir: str, quarantine: bool = True) -> dict:
    """Raw ratings, profiles and exchange books -> community_ratings, users,
    enriched_ratings and demographic_ratings stage tables, plus the rating
    quarantine and the community audit, all written under ``out_dir``.

    Users are written first and the enrichment reads them back, so every
    table derives from the same written profile rows."""
    ratings = tables.ratings(spark, data_dir)
    profiles = tables.profiles(spark, data_dir)
    exchange = tables.exchange(spark, data_dir)
    explicit = ops.explicit_ratings(ratings).select("user_id", "isbn", "rating", "isbn_clean").persist()
    hist = rating_stats.rating_histogram(explicit.select(F.col("isbn_clean").alias("isbn"), "rating"), ["isbn"]).persist()
    out = {"community_ratings": write_stage(ops.community_from_histogram(hist), out_dir, "community_ratings")}
    out["users"] = write_stage(ops.clean_reader_profiles(profiles), out_dir, "users")
    out["enriched_ratings"] = write_stage(
        ops.enrich_ratings(ratings, out["users"], explicit), out_dir, "enriched_ratings"
    )
    out["demographic_ratings"] = write_stage(
        ops.demographic_ratings(out["enriched_ratings"]), out_dir, "demographic_ratings"
    )
    if quarantine:
        out["rating_rejects"] = write_stage(ops.rating_rejects(ratings), out_dir, "rating_rejects")
    out["community_audit"] = write_stage(
        ops.community_audit(exchange, ratings, profiles, histogram=hist), out_dir, "community_audit"
    )
    hist.unpersist()
    explicit.unpersist()
    return out


def clean_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community ratings as written by the community job."""
    return run_community_job(spark, data_dir, new_run_dir(spark, "clean_community"), quarantine=False)[
        "community_ratings"
    ]


def community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community ratings as a lazy plan, for queries that build on them."""
    return ops.community_ratings(tables.ratings(spark, data_dir))


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_reader_profiles(tables.profiles(spark, data_dir))


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.enrich_ratings(tables.ratings(spark, data_dir), users(spark, data_dir))


def demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.demographic_ratings(enriched(spark, data_dir))


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.item_rating_stats(tables.ratings(spark, data_dir))


def rating_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rating rows, written to a quarantine table and read back."""
    out = new_run_dir(spark, "rating_rejects")
    return write_stage(ops.rating_rejects(tables.ratings(spark, data_dir)), out, "rating_rejects")


def clean_reader_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users stage table, written and read back. The count of UK readers is
    written beside it, as ``reader_counts``."""
    out = new_run_dir(spark, "users")
    written = write_stage(users(spark, data_dir), out, "users")
    write_stage(ops.reader_counts(written), out, "reader_counts")
    return written


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched_ratings stage table, written and read back."""
    return write_stage(enriched(spark, data_dir), new_run_dir(spark, "enriched"), "enriched_ratings")


def demographic_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demographic_ratings stage table, written and read back."""
    return write_stage(demographic(spark, data_dir), new_run_dir(spark, "demographic"), "demographic_ratings")


def clean_exchange_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange listings with a valid ISBN, written and read back. How many rows
    were kept and dropped is written beside them, as ``exchange_counts``."""
    exchange, out = tables.exchange(spark, data_dir), new_run_dir(spark, "exchange")
    write_stage(ops.exchange_isbn_counts(exchange), out, "exchange_counts")
    return write_stage(ops.clean_exchange_books(exchange), out, "exchange_books")


def community_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.community_audit(
        tables.exchange(spark, data_dir), tables.ratings(spark, data_dir), tables.profiles(spark, data_dir)
    )


def feedback_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.feedback_split(tables.ratings(spark, data_dir))


def reader_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.reader_activity(tables.ratings(spark, data_dir), tables.profiles(spark, data_dir))


def uk_reader_book_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.uk_reader_book_ratings(enriched(spark, data_dir))


def age_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.age_rating_correlation(tables.ratings(spark, data_dir), users(spark, data_dir))


def reader_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjusted.reader_adjusted_ratings(tables.ratings(spark, data_dir))


def rating_recency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.rating_recency_rollup(tables.ratings(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.rating_histogram(tables.ratings(spark, data_dir))


def isbn_bridge_community(spark: SparkSession, data_dir: str) -> DataFrame:
    return stem_community_ratings(tables.ratings(spark, data_dir))


def approx_readers_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_readers_per_book(tables.ratings(spark, data_dir))


def approx_top_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_isbns(tables.ratings(spark, data_dir))
