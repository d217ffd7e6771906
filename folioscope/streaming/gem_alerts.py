"""Alerts for books that become hidden gems while their ratings arrive.

Ratings with the same ``received_at`` form one moment and count together. A batch may
end within a moment, so the newest one is held back until a later rating arrives. All
earlier moments are added to a state of one row per ISBN: its ratings so far and the
first moment at which they made a gem.

The state remembers its batches, and each batch writes its alerts to a folder of its
own. A batch repeated after a failure therefore counts once and alerts once.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from folioscope import settings
from folioscope.operators.community import explicit_ratings
from folioscope.streaming.community_stream import rating_stream
from folioscope.streaming.state_tables import KeyedTable, read_keyed

SUMS = [StructField("n", LongType()), StructField("total", LongType())]
MOMENT = [StructField("received_at", TimestampType()), *SUMS]
MOMENTS = StructType([StructField("isbn", StringType()), *MOMENT])
STATE = StructType([StructField("isbn", StringType()), *SUMS, StructField("gem", StructType(MOMENT)),
                    StructField("alert_batch", LongType())])
ALERTS = "book_key string, title string, publisher string, became_gem_at timestamp, bc_rating_count bigint, bc_rating double"


def little_reviewed(books: DataFrame) -> DataFrame:
    """Cleaned books that good ratings would make hidden gems."""
    return books.where(F.col("isbn").isNotNull() & (F.col("goodreads_review_count") < settings.GEM_MAX_REVIEWS))


def moments(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Number and sum of the explicit ratings of each of the books' ISBNs at each moment.
    Most ratings are of other books, so these leave before anything is summed."""
    rated = explicit_ratings(ratings).select(F.col("isbn_clean").alias("isbn"), "received_at", "rating")
    return rated.join(books.select("isbn").distinct(), "isbn", "left_semi").groupBy("isbn", "received_at").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total"))


def add_moments(state: DataFrame, new: DataFrame, batch_id: int) -> DataFrame:
    """The state of the ISBNs in ``new`` once its moments follow those in ``state``."""
    rows = state.withColumn("received_at", F.lit(None).cast("timestamp")).unionByName(new, allowMissingColumns=True)
    so_far = Window.partitionBy("isbn").orderBy("received_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = rows.withColumns({"n": F.sum("n").over(so_far), "total": F.sum("total").over(so_far)})
    rating = F.col("total") / F.col("n") / settings.COMMUNITY_SCALE_DIVISOR
    is_gem = F.col("received_at").isNotNull() & (F.col("n") >= settings.GEM_MIN_VOTES) & (rating >= settings.GEM_MIN_RATING)
    first = F.min(F.when(is_gem, F.struct("received_at", "n", "total")))
    return sums.groupBy("isbn").agg(
        F.max("n").alias("n"), F.max_by("total", "n").alias("total"), F.coalesce(F.max("gem"), first).alias("gem"),
        F.coalesce(F.max("alert_batch"), F.when(first.isNotNull(), F.lit(batch_id))).alias("alert_batch"))


def alerts_of(state: DataFrame, books: DataFrame, batch_id: int) -> DataFrame:
    """The alerts that ``batch_id`` gave rise to, one for each book."""
    return state.where(F.col("alert_batch") == batch_id).join(books.select("isbn", "book_key", "title", "publisher"), "isbn").select(
        "book_key", "title", "publisher", F.col("gem.received_at").alias("became_gem_at"),
        F.col("gem.n").alias("bc_rating_count"),
        (F.col("gem.total") / F.col("gem.n") / settings.COMMUNITY_SCALE_DIVISOR).alias("bc_rating"))


def gem_state(spark: SparkSession, work_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{work_dir}/gem_state", STATE, ["isbn"])


def newest_moment(spark: SparkSession, work_dir: str, batch_id: int) -> DataFrame:
    """What was held back after a batch."""
    return read_keyed(spark, f"{work_dir}/newest_moment/{batch_id}", MOMENTS)


def add_batch(batch: DataFrame, batch_id: int, books: DataFrame, work_dir: str) -> None:
    """Adds a batch of raw ratings to the state and writes the alerts it causes."""
    spark = batch.sparkSession
    state = gem_state(spark, work_dir)
    labels = state.current().labels
    if str(batch_id) not in labels:
        seen = moments(batch, books).unionByName(newest_moment(spark, work_dir, batch_id - 1)).groupBy("isbn", "received_at").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")).persist()
        newest = F.lit(seen.agg(F.max("received_at")).first()[0])
        seen.where(F.col("received_at") == newest).write.mode("overwrite").parquet(f"{work_dir}/newest_moment/{batch_id}")
        over = seen.where(F.col("received_at") < newest)
        state.upsert(add_moments(state.matching(over), over, batch_id), str(batch_id))
        seen.unpersist()
        labels = state.current().labels
    changed = state.rows(since=labels.index(str(batch_id)))
    alerts_of(changed, books, batch_id).write.mode("overwrite").parquet(f"{work_dir}/alerts/batch_id={batch_id}")


def gem_alerts(spark: SparkSession, work_dir: str, books: DataFrame) -> DataFrame:
    """All alerts written so far, and those due if the newest moment is over."""
    written = read_keyed(spark, f"{work_dir}/alerts", ALERTS).drop("batch_id")
    state = gem_state(spark, work_dir)
    labels = state.current().labels
    if not labels:
        return written
    last = int(labels[-1])
    held = newest_moment(spark, work_dir, last)
    return written.unionByName(alerts_of(add_moments(state.matching(held), held, last + 1), books, last + 1))


def run_gem_alert_stream(spark: SparkSession, source_dir: str, work_dir: str, books: DataFrame,
                         files_per_batch: int = 1) -> DataFrame:
    """Reads every rating file now in ``source_dir``, in the order of ``received_at``,
    resuming where the last run under ``work_dir`` stopped. ``books`` are cleaned
    catalog books. Returns one row for each book that was a hidden gem at some moment."""
    books = little_reviewed(books)
    query = (
        rating_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(lambda batch, batch_id: add_batch(batch, batch_id, books, work_dir))
        .option("checkpointLocation", f"{work_dir}/_gem_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return gem_alerts(spark, work_dir, books)
