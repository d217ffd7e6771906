"""Daily explicit-rating activity per ISBN from the rating stream.

A row is late when ``rated_at`` is missing or it arrived more than seven
days after it was rated; late rows go to a side table. On-time explicit
ratings are counted per (UTC day of ``rated_at``, ISBN).

Each micro-batch writes its own counts and sums, in a folder named by the
batch, and reading adds them up. So rows count whatever their order of
arrival, no state is kept, and a replayed batch replaces itself.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from folioscope.operators.community import explicit_ratings
from folioscope.streaming.community_stream import rating_stream
from folioscope.streaming.state_tables import read_keyed

LATE_AFTER = "7 days"

DELTAS = StructType([
    StructField("activity_date", DateType()), StructField("isbn", StringType()),
    StructField("rating_count", LongType()), StructField("rating_sum", LongType()),
])


def is_late(max_delay: str = LATE_AFTER):
    return F.col("rated_at").isNull() | (
        F.col("received_at") > F.col("rated_at") + F.expr(f"INTERVAL {max_delay}")
    )


def run_daily_activity_stream(spark: SparkSession, source_dir: str, work_dir: str,
                              files_per_batch: int = 1) -> DataFrame:
    """Process every rating file now in ``source_dir`` and return the daily
    activity table; late rows are appended to ``late_ratings``."""
    daily_path = f"{work_dir}/daily_rating_activity"
    late_path = f"{work_dir}/late_ratings"
    stream = rating_stream(spark, source_dir, files_per_batch)

    late = stream.where(is_late())
    late_query = (
        late.writeStream.format("parquet")
        .option("path", late_path)
        .option("checkpointLocation", f"{work_dir}/_late_checkpoint")
        .trigger(availableNow=True)
        .start()
    )

    on_time = explicit_ratings(stream.where(~is_late()))

    def count(batch: DataFrame, batch_id: int) -> None:
        day = F.date_from_unix_date(F.floor(F.unix_seconds("rated_at") / 86400).cast("int"))
        cells = batch.groupBy(day.alias("activity_date"), F.col("isbn_clean").alias("isbn")).agg(
            F.count(F.lit(1)).alias("rating_count"), F.sum("rating").alias("rating_sum"))
        cells.write.mode("overwrite").parquet(f"{daily_path}/batch_id={batch_id}")

    query = (
        on_time.writeStream.foreachBatch(count)
        .option("checkpointLocation", f"{work_dir}/_daily_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    late_query.awaitTermination()
    deltas = read_keyed(spark, daily_path, DELTAS)
    return deltas.groupBy("activity_date", "isbn").agg(
        F.sum("rating_count").alias("rating_count"), (F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating"))
