"""Ordered reports without a single-task sort.

``global_rank`` numbers the rows of a DataFrame 1..n in a total order. A
window ordered without a partition would pull every row into one task, so
instead the rows are range-partitioned on the full sort key and checkpointed
(so the partition assignment cannot change between the two uses below). Each
partition numbers its own rows; per-partition row counts - one row per
partition, a size bounded by the partition count - give every partition
its starting offset.

``top_n`` is the bounded case: Spark evaluates ``orderBy(...).limit(n)`` as
a per-partition top-n followed by a final merge of n rows per partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.sources.workspace import ensure_checkpoint_dir


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row under ``order``.

    ``order`` must be a total order (end with a unique key) for the rank to
    be deterministic.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(num_partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order`` with a 1-based rank."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
