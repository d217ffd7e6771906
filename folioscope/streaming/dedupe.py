"""Drop re-sent duplicate rating rows from the rating stream.

A re-sent row repeats every column, including ``received_at``. Each micro-batch
is therefore compared with the stored rows received on the same days, and reads
only these days, however late or out of order it comes. ``received_at`` is never null. A batch writes to a folder of its own, so a
replayed batch replaces itself.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from folioscope.sources.tables import RATINGS_SCHEMA
from folioscope.streaming.community_stream import rating_stream
from folioscope.streaming.state_tables import read_keyed

KEY = ["user_id", "isbn", "rating", "rated_at", "received_at"]
STORED = StructType([*RATINGS_SCHEMA, StructField("batch_id", LongType()), StructField("received_day", DateType())])


def stored_rows(path: str, batch: DataFrame) -> DataFrame:
    """What is stored of the days on which the rows of ``batch`` came."""
    first, last = batch.select(F.min(F.to_date("received_at")), F.max(F.to_date("received_at"))).first()
    return read_keyed(batch.sparkSession, path, STORED).where(F.col("received_day").between(first, last))


def run_dedupe_stream(spark: SparkSession, source_dir: str, work_dir: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Append first copies of each distinct row to ``clean_ratings`` and return it."""
    out = f"{work_dir}/clean_ratings"

    def add(batch: DataFrame, batch_id: int) -> None:
        new = batch.distinct().withColumn("received_day", F.to_date("received_at")).alias("new")
        stored = stored_rows(out, batch).where(F.col("batch_id") < batch_id).alias("old")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in ("received_day", *KEY)]
        first = new.join(stored, reduce(and_, same), "left_anti")
        # a few files for each day, however many tasks found its rows
        first.hint("rebalance", "received_day").write.mode("overwrite").partitionBy("received_day").parquet(f"{out}/batch_id={batch_id}")

    query = (
        rating_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{work_dir}/_dedupe_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_keyed(spark, out, STORED).select(*RATINGS_SCHEMA.names)
