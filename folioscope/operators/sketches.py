"""Approximate profiles for cheap monitoring of large tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.operators.community import explicit_ratings
from folioscope.operators.ranking import top_n

REVIEW_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_readers_per_book(ratings: DataFrame) -> DataFrame:
    """Distinct readers per cleaned ISBN, as a double.

    Per-book counts are mostly small, where a HyperLogLog register
    collision alone is an error above 5%, so the count is exact: a
    (ISBN, reader) reduction with map-side combining followed by a count
    per ISBN. Both steps shuffle only distinct pairs, so a book rated by a
    large share of readers is spread over many tasks before its final count.
    """
    e = explicit_ratings(ratings).where(F.col("user_id").isNotNull())
    pairs = e.select(F.col("isbn_clean").alias("isbn"), "user_id").distinct()
    return pairs.groupBy("isbn").agg(F.count(F.lit(1)).cast("double").alias("approx_readers"))


def approx_quantiles(df: DataFrame, col: str, qs=REVIEW_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile estimates (rank error <= 1/accuracy) as
    (quantile, value) rows; every value occurs in the data."""
    est = df.agg(F.percentile_approx(col, list(qs), accuracy).alias("_v"))
    return est.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("_v").alias("value")
            )
        )
    )


def approx_top_isbns(ratings: DataFrame, n: int = 20) -> DataFrame:
    """The n most-rated cleaned ISBNs by explicit ratings.

    A grouped count with map-side combining is already one pass with a
    shuffle of one row per ISBN and map task, so the counts here are exact
    (an exact count is within any error bound)."""
    counts = explicit_ratings(ratings).groupBy(F.col("isbn_clean").alias("isbn")).agg(
        F.count(F.lit(1)).cast("double").alias("est_count")
    )
    return top_n(counts, [F.col("est_count").desc(), F.col("isbn").asc()], n).select("rank", "isbn", "est_count")
