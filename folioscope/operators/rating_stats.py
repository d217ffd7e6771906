"""Exact per-key rating statistics through a value histogram.

Ratings take few distinct values, so the ratings are first reduced to a
histogram ``(key, rating, cnt)`` with a map-side-combined hash aggregate.
Mean, sample standard deviation, exact median, minimum and maximum are then
computed from the histogram, whose size is bounded by keys x distinct
ratings. A key that holds a large share of all ratings is therefore reduced
to a handful of rows before any shuffle, and the histogram is a mergeable
state: adding new ratings is a union and a re-sum, which the streaming and
incremental jobs rely on.

Sums are kept as exact integers (decimal(38,0)), so the results do not
depend on partitioning or arrival order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def rating_histogram(df: DataFrame, keys, rating: str = "rating") -> DataFrame:
    """Count rows per key and rating value: ``(keys..., rating, cnt)``."""
    keys = list(keys)
    return df.groupBy(*keys, F.col(rating).alias("rating")).agg(F.count(F.lit(1)).alias("cnt"))


def merge_histograms(*hists: DataFrame, keys) -> DataFrame:
    """Union histograms and add their counts."""
    keys = list(keys)
    out = hists[0]
    for h in hists[1:]:
        out = out.unionByName(h)
    return out.groupBy(*keys, "rating").agg(F.sum("cnt").alias("cnt"))


def stats_from_histogram(hist: DataFrame, keys) -> DataFrame:
    """Per key: n, mean, sample stddev (null for n = 1), exact median (mean of
    the two middle values for even n), min and max."""
    keys = list(keys)
    whole = Window.partitionBy(*keys)
    upto = whole.orderBy("rating").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = hist.withColumn("_n", F.sum("cnt").over(whole)).withColumn("_cum", F.sum("cnt").over(upto))
    r = F.col("rating").cast(_EXACT)
    lo_pos = F.floor((F.col("_n") - 1) / 2)
    hi_pos = F.floor(F.col("_n") / 2)
    agg = h.groupBy(*keys).agg(
        F.sum("cnt").alias("n"),
        F.sum(r * F.col("cnt")).alias("_s"),
        F.sum(r * r * F.col("cnt")).alias("_ss"),
        F.min(F.when(F.col("_cum") > lo_pos, F.col("rating"))).alias("_mlo"),
        F.min(F.when(F.col("_cum") > hi_pos, F.col("rating"))).alias("_mhi"),
        F.min("rating").alias("min"),
        F.max("rating").alias("max"),
    )
    n = F.col("n")
    spread = (n.cast(_EXACT) * F.col("_ss") - F.col("_s") * F.col("_s")).cast("double")
    return agg.select(
        *keys,
        "n",
        (F.col("_s").cast("double") / n).alias("mean"),
        F.when(n > 1, F.sqrt(spread / (n.cast("double") * (n - 1)))).alias("stddev"),
        ((F.col("_mlo") + F.col("_mhi")) / 2.0).alias("median"),
        "min",
        "max",
    )
