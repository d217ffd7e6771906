"""Erases young readers from the stage tables.

The tables end up as if the readers' profiles and ratings had never come in. Tables of
readers are filtered. Of the tables per book, only the rows of ISBNs that these readers
rated are computed again. New rows are written to the side first and then replace the
table, so no older version with erased readers remains. ``users``, which tells whom to
erase, comes last: a job that stops between two tables is finished by running it again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope import settings
from folioscope.operators import community as ops
from folioscope.operators.duckdb_sql import EXPLICIT_CTE, USERS_CTE
from folioscope.plans import catalog_job
from folioscope.plans.community_job import run_community_job
from folioscope.plans.master_job import run_master_job
from folioscope.sources import tables
from folioscope.sources.stage import read_stage, stage_path, write_stage
from folioscope.sources.workspace import materialize, new_run_dir

MIN_AGE = 16


def young_readers(users: DataFrame, min_age: int = MIN_AGE) -> DataFrame:
    """Ids of readers with any profile row below ``min_age``."""
    return users.where((F.col("age") < min_age) & F.col("user_id").isNotNull()).select("user_id").distinct()


def without(rows: DataFrame, readers: DataFrame) -> DataFrame:
    """``rows`` of other readers, and of none."""
    return rows.join(readers, "user_id", "left_anti")


def rating_changes(ratings: DataFrame, readers: DataFrame) -> DataFrame:
    """Community ratings before and after ``readers`` are erased, of the ISBNs that
    lose a rating. ``new_rating`` is null once too few ratings are left."""
    gone = readers.withColumn("gone", F.lit(True))
    rows = ops.explicit_ratings(ratings).join(gone, "user_id", "left")
    left = F.col("gone").isNull()
    sums = rows.groupBy(F.col("isbn_clean").alias("isbn")).agg(
        F.count("*").alias("old_count"), F.count_if(left).alias("new_count"),
        (F.avg("rating") / settings.COMMUNITY_SCALE_DIVISOR).alias("old_rating"),
        (F.avg(F.when(left, F.col("rating"))) / settings.COMMUNITY_SCALE_DIVISOR).alias("mean_left"))
    enough = F.col("new_count") >= settings.MIN_COMMUNITY_VOTES
    return sums.where((F.col("old_count") >= settings.MIN_COMMUNITY_VOTES) & (F.col("new_count") < F.col("old_count"))).select(
        "isbn", "old_count", "new_count", "old_rating", F.when(enough, F.col("mean_left")).alias("new_rating"))


def erase_from_stage(spark: SparkSession, data_dir: str, stage_dir: str, min_age: int = MIN_AGE) -> DataFrame:
    """Erases readers below ``min_age`` from the tables of the community and master jobs
    in ``stage_dir``. Returns the community ratings that change; none on a second run."""
    def stored(name: str) -> DataFrame:
        return spark.read.parquet(stage_path(stage_dir, name))

    def renew(name: str, rows: DataFrame) -> DataFrame:
        return write_stage(materialize(rows, name), stage_dir, name)

    users = read_stage(spark, stage_dir, "users")
    readers = young_readers(users, min_age).persist()  # their ids are written nowhere
    ratings, profiles = tables.ratings(spark, data_dir), tables.profiles(spark, data_dir)
    changes = materialize(rating_changes(ratings, readers), "rating_changes")
    if readers.isEmpty():
        return changes
    rated = materialize(ops.explicit_ratings(ratings).join(readers, "user_id", "left_semi").select(
        F.col("isbn_clean").alias("isbn")).distinct(), "rated_by_young")

    def renew_rated(name: str, rows: DataFrame) -> None:
        kept = stored(name).join(rated, "isbn", "left_anti")
        renew(name, kept.unionByName(rows.join(rated, "isbn", "left_semi")))

    remaining = without(ratings, readers)
    enriched = renew("enriched_ratings", without(stored("enriched_ratings"), readers))
    renew("rating_rejects", without(stored("rating_rejects"), readers))
    renew_rated("demographic_ratings", ops.demographic_ratings(enriched))
    renew_rated("community_ratings", ops.community_ratings(remaining))
    renew("community_audit", ops.community_audit(tables.exchange(spark, data_dir), remaining, without(profiles, readers)))
    run_master_job(spark, stage_dir)
    renew("users", without(users, readers))
    readers.unpersist()
    return changes


def erase_readers(spark: SparkSession, data_dir: str, min_age: int = MIN_AGE) -> DataFrame:
    """Builds the stage tables, then erases readers below ``min_age`` from them."""
    stage_dir = new_run_dir(spark, "erase_readers")
    write_stage(catalog_job.books(spark, data_dir), stage_dir, "books")
    run_community_job(spark, data_dir, stage_dir)
    run_master_job(spark, stage_dir)
    return erase_from_stage(spark, data_dir, stage_dir, min_age)


ERASE_READERS_SQL = f"""WITH {EXPLICIT_CTE.strip()}, {USERS_CTE.strip()},
young AS (SELECT DISTINCT user_id FROM users_c WHERE age < 16 AND user_id IS NOT NULL),
r AS (SELECT isbn_clean AS isbn, rating, user_id IS NULL OR user_id NOT IN (SELECT user_id FROM young) AS stays FROM explicit)
SELECT isbn, count(*), count(*) FILTER (WHERE stays), avg(rating) / 2,
  CASE WHEN count(*) FILTER (WHERE stays) >= 10 THEN avg(rating) FILTER (WHERE stays) / 2 END
FROM r GROUP BY isbn HAVING count(*) >= 10 AND count(*) > count(*) FILTER (WHERE stays)"""
