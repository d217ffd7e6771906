"""Community ratings kept current from a stream of rating files.

Every micro-batch is merged into the community state under its batch number. The
state remembers the batches it holds, so one replayed after a failure counts once,
and the stream's checkpoint makes a restart resume where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from folioscope.sources.tables import RATINGS_SCHEMA
from folioscope.streaming.incremental import community_table, merge_ratings


def rating_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Rating files of ``source_dir`` as a stream, oldest file first."""
    return (
        spark.readStream.schema(RATINGS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def run_community_stream(spark: SparkSession, source_dir: str, work_dir: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Process every rating file now in ``source_dir`` (resuming from the
    checkpoint under ``work_dir``) and return the community table."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_ratings(batch.sparkSession, work_dir, batch, f"stream-{batch_id}")

    query = (
        rating_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{work_dir}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return community_table(spark, work_dir)
