"""Counts that watch the rating feed and the cleaning jobs over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.operators.catalog import catalog_rejects
from folioscope.operators.community import rating_rejects
from folioscope.streaming.daily_activity import is_late

REASONS = {"catalog": ("no_key", "bad_rating", "duplicate"), "ratings": ("not_explicit", "bad_isbn")}


def rating_recency_rollup(ratings: DataFrame) -> DataFrame:
    """Ratings above 0 per UTC month of ``rated_at``, with their mean and the share
    that arrived late. Ratings without ``rated_at`` form one row of their own."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("rated_at") / 86400).cast("int"))
    return ratings.where("rating > 0").groupBy(F.trunc(day, "month").alias("rated_month")).agg(
        F.count("*").alias("rating_count"), F.avg("rating").alias("avg_rating"),
        F.avg(F.coalesce(is_late(), F.lit(False)).cast("int")).alias("late_share"))


def quarantine_summary(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rejected rows per source and reason; reasons without rows count 0."""
    def counts(rejects: DataFrame, source: str) -> DataFrame:
        reasons = REASONS[source]
        wide = rejects.agg(*[F.count_if(F.col("reason") == r).alias(r) for r in reasons])
        return wide.unpivot([], list(reasons), "reason", "quarantined_rows").select(
            F.lit(source).alias("source"), "reason", "quarantined_rows")

    return counts(catalog_rejects(catalog), "catalog").unionByName(counts(rating_rejects(ratings), "ratings"))


RATING_RECENCY_ROLLUP_SQL = """SELECT CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS rated_month,
       count(*) AS rating_count, avg(rating) AS avg_rating,
       avg(CASE WHEN rated_at IS NULL OR received_at > rated_at + INTERVAL 7 DAY THEN 1 ELSE 0 END) AS late_share
FROM reader_ratings WHERE rating > 0 GROUP BY 1"""
