"""Community ratings and master, kept current as ratings arrive.

The community state has one row per rated ISBN: how often it got each rating, and
the community statistics that follow, null below the vote minimum. Merging a batch
adds its ratings to the rows of its own ISBNs. The batch's name becomes part of the
state in the same step, so merging it again changes nothing.

Each row knows the version in which it last changed. A refresh of master takes the
ISBNs changed since the version that master holds, and reads only their buckets.
So a job that stops at any point is finished by running it again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from folioscope.operators.community import COMMUNITY_COLUMNS, community_from_histogram, isbn_histogram
from folioscope.operators.master import MASTER_COLUMNS, build_master
from folioscope.operators.rating_stats import merge_histograms
from folioscope.schemas import COMMUNITY, MASTER
from folioscope.sources.workspace import materialize
from folioscope.streaming.state_tables import KeyedTable

CELLS = ArrayType(StructType([StructField("rating", LongType()), StructField("cnt", LongType())]))
STATE = StructType([*COMMUNITY, StructField("cells", CELLS), StructField("changed_in", LongType())])


def community_state(spark: SparkSession, state_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{state_dir}/community_state", STATE, ["isbn"])


def master_state(spark: SparkSession, state_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{state_dir}/master_state", MASTER, ["book_key"])


def merge_ratings(spark: SparkSession, state_dir: str, ratings: DataFrame, batch_id: str) -> DataFrame:
    """Merge a batch of raw rating rows into the community state under
    ``state_dir``. Returns the ISBNs whose community row was inserted or
    changed by this merge."""
    state = community_state(spark, state_dir)
    before = state.current()
    if batch_id not in before.labels:
        new = materialize(isbn_histogram(ratings), "new_ratings")
        state.upsert(state_rows(state, new, before.number + 1), batch_id)
    return changed_isbns(state, before.number).where("bc_rating_count is not null").select("isbn")


def state_rows(state: KeyedTable, change: DataFrame, version: int) -> DataFrame:
    """The state of the ISBNs in ``change`` once its counts per (isbn, rating) are
    added. Counts below zero take ratings away."""
    held = state.matching(change).select("isbn", F.inline("cells"))
    cells = merge_histograms(held, change, keys=["isbn"]).where("cnt > 0")
    listed = cells.groupBy("isbn").agg(F.sort_array(F.collect_list(F.struct("rating", "cnt"))).alias("cells"))
    return listed.join(community_from_histogram(cells), "isbn", "left").withColumn("changed_in", F.lit(version))


def changed_isbns(state: KeyedTable, since: int) -> DataFrame:
    """State rows changed after version ``since``."""
    return state.rows(since).where(F.col("changed_in") > since)


def community_table(spark: SparkSession, state_dir: str) -> DataFrame:
    rows = community_state(spark, state_dir).rows().select(*COMMUNITY_COLUMNS)
    return rows.where("bc_rating_count is not null")


def master_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return master_state(spark, state_dir).rows().select(*MASTER_COLUMNS)


def write_master(spark: SparkSession, state_dir: str, books: DataFrame) -> DataFrame:
    """Build and write the whole master table from the community state."""
    version = community_state(spark, state_dir).current().number
    master_state(spark, state_dir).replace(build_master(books, community_table(spark, state_dir)), str(version))
    return master_table(spark, state_dir)


def held_version(master: KeyedTable) -> int:
    """The version of the community state that master holds."""
    return max(map(int, master.current().labels), default=0)


def refresh_master(spark: SparkSession, state_dir: str, books: DataFrame) -> DataFrame:
    """Upsert the master rows of books whose community ratings changed since
    master was last written or refreshed; returns the new master."""
    state, master = community_state(spark, state_dir), master_state(spark, state_dir)
    version, held = state.current().number, held_version(master)
    if version > held:
        changed = materialize(changed_isbns(state, held), "changed_isbns")
        books = books.join(changed.select("isbn"), "isbn", "left_semi")
        rows = build_master(books, changed.where("bc_rating_count is not null"))
        master.upsert(rows, str(version), deletes=books)
    return master_table(spark, state_dir)
