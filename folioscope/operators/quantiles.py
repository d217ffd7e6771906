"""Exact interpolated quantiles without gathering a column in one task.

Values are reduced to a histogram per (group, value); the histogram is
range-partitioned and checkpointed, each partition computes running counts
locally, and per-partition totals (one row per partition and group) give
the offsets. The order statistic at position p is then the smallest value
whose running count exceeds p, a distributive aggregate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.sources.workspace import ensure_checkpoint_dir


def running_counts(hist: DataFrame, groups: list[str], value: str, weight: str = "cnt") -> DataFrame:
    """Add ``_cum`` (rows <= value within the group) and ``_n`` (group total)."""
    spark = hist.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(g) for g in groups] + [F.col(value)]
    ranged = (
        hist.repartitionByRange(parts, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = ranged.withColumn(
        "_local_cum",
        F.sum(weight).over(
            Window.partitionBy("_part", *groups).orderBy(value).rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
        ),
    )
    sizes = ranged.groupBy("_part", *groups).agg(F.sum(weight).alias("_size"))
    by_group = Window.partitionBy(*groups).orderBy("_part")
    offsets = sizes.select(
        "_part", *groups,
        F.coalesce(
            F.sum("_size").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_size").over(Window.partitionBy(*groups)).alias("_n"),
    )
    return (
        local.join(F.broadcast(offsets), ["_part", *groups])
        .withColumn("_cum", F.col("_offset") + F.col("_local_cum"))
        .drop("_part", "_local_cum", "_offset")
    )


def exact_quantiles(long_df: DataFrame, groups: list[str], value: str, qs) -> DataFrame:
    """Per group: non-null count and linear-interpolated quantiles
    ``q{int(q*100)}`` at zero-based position q*(n-1)."""
    hist = (
        long_df.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    cum = running_counts(hist, groups, value)
    aggs = []
    for q in qs:
        pos = (F.col("_n") - 1) * q
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [
            F.min(F.when(F.col("_cum") > lo, F.col(value))).alias(f"_lo{int(q * 100)}"),
            F.min(F.when(F.col("_cum") > hi, F.col(value))).alias(f"_hi{int(q * 100)}"),
            F.first((pos - lo).cast("double")).alias(f"_fr{int(q * 100)}"),
        ]
    per = cum.groupBy(*groups).agg(F.first("_n").alias("n"), *aggs)
    out = [F.col(g) for g in groups] + [F.col("n")]
    for q in qs:
        k = int(q * 100)
        lo, hi, fr = F.col(f"_lo{k}"), F.col(f"_hi{k}"), F.col(f"_fr{k}")
        out.append((lo + (hi - lo) * fr).alias(f"q{k}"))
    return per.select(*out)
