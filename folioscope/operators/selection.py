"""Which books to promote, and which to add to the catalog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.functions import isbn_stem
from folioscope.operators.catalog import catalog_keys
from folioscope.operators.community import clean_exchange_books, explicit_ratings
from folioscope.operators.duckdb_sql import BUILD_MASTER_SQL, CATALOG_KEYS_SQL, CLEAN_EXCHANGE_BOOKS_SQL, \
    ENRICH_RATINGS_SQL, ISBN_BRIDGE_COMMUNITY_SQL, stem
from folioscope.sources.workspace import materialize

SLICES = 256

#: Bits of a number.
BITS = 64

#: Share of all possible pairs from which on a reader counts as avid.
AVID_SHARE = 0.02


def _unbeaten(books: DataFrame, *group: str) -> DataFrame:
    """Rows that no row of their group beats. Those that could beat a row come
    before it, best gap and then best engagement decide."""
    before = Window.partitionBy(*group).orderBy(F.desc("engagement_score"), F.desc("rating_gap")).rowsBetween(
        Window.unboundedPreceding, -1)
    best = F.max(F.struct("rating_gap", "engagement_score")).over(before)
    beaten = (F.col("_best.rating_gap") > F.col("rating_gap")) | (
        (F.col("_best.rating_gap") == F.col("rating_gap")) & (F.col("_best.engagement_score") > F.col("engagement_score")))
    return books.withColumn("_best", best).where(~F.coalesce(beaten, F.lit(False))).drop("_best")


def priority_books(master: DataFrame) -> DataFrame:
    """Each publisher's books that no other of its books matches in both engagement
    and rating gap and exceeds in one.

    A publisher may hold a large share of all books, so slices of its books are
    thinned out first; what a slice drops is beaten in the whole group too."""
    books = master.select("book_key", "publisher", "title", "authors", "engagement_score", "rating_gap").dropna(
        subset=["publisher", "engagement_score", "rating_gap"])
    sliced = books.withColumn("_slice", F.pmod(F.xxhash64("book_key"), F.lit(SLICES)))
    return _unbeaten(_unbeaten(sliced, "publisher", "_slice").drop("_slice"), "publisher")


def _avid_readers(read: DataFrame) -> list[int]:
    """Readers who alone make a large part of all possible pairs of a gem and a book."""
    pairs = (F.count("*") * F.count_if("is_gem")).alias("pairs")
    possible = read.select("book_key", "is_gem").distinct().agg(pairs).first()[0]
    most = read.groupBy("user_id").agg(pairs).where((F.col("pairs") > 0) & (F.col("pairs") >= possible * AVID_SHARE))
    return [r.user_id for r in most.orderBy(F.desc("pairs"), "user_id").limit(BITS).collect()]


def _side(books: DataFrame, side: str) -> DataFrame:
    return books.select(*(F.col(c).alias(f"{side}_{c}") for c in ("key", "readers", "avid", "block", "place")))


def gem_reader_overlap(master: DataFrame, ratings: DataFrame) -> DataFrame:
    """For each hidden gem and every other book that shares readers with it: how
    many, and their share of the readers of either.

    A reader of very many books makes pairs of nearly all of them. The few such readers
    are bits of a number that each book carries, so what two books share of them is seen
    when the pair is returned. Only pairs by other readers are joined and counted; of these
    each gem knows the books, as bits for a block of them, to return no pair twice."""
    books = master.where("bc_rating is not null").select(
        "book_key", "isbn", (F.col("book_category") == "Hidden Gem").alias("is_gem"))
    read = explicit_ratings(ratings).where("user_id is not null").select("user_id", F.col("isbn_clean").alias("isbn")).distinct()
    read = materialize(read.join(books, "isbn").select("user_id", "book_key", "is_gem"), "book_readers")
    avid = F.array(*map(F.lit, _avid_readers(read))).cast("array<bigint>")
    read = read.withColumn("bit", F.array_position(avid, F.col("user_id")).cast("int") - 1)

    slice_ = F.pmod(F.xxhash64("key"), F.lit(SLICES))
    number = F.row_number().over(Window.partitionBy(slice_).orderBy("key")) - 1
    books = read.groupBy(F.col("book_key").alias("key"), "is_gem").agg(
        F.count("*").alias("readers"), F.coalesce(F.bit_or(F.expr("if(bit >= 0, shiftleft(1L, bit), 0L)")), F.lit(0)).alias("avid"))
    books = materialize(books.withColumn("number", number).select(
        "*", (F.floor(F.col("number") / BITS) * SLICES + slice_).alias("block"), (F.col("number") % BITS).alias("place")), "read_books")
    gems, others = _side(books.where("is_gem"), "gem"), _side(books, "other")

    others_read = read.where("bit < 0").select("user_id", F.col("book_key").alias("other_key"))
    gems_read = read.where("bit < 0 and is_gem").select("user_id", F.col("book_key").alias("gem_key"))
    counted = gems_read.join(others_read, "user_id").where("gem_key != other_key").groupBy("gem_key", "other_key").agg(F.count("*").alias("counted"))
    counted = materialize(counted.join(gems, "gem_key").join(others, "other_key"), "counted_pairs")

    known = counted.groupBy("gem_key", "other_block").agg(F.bit_or(F.expr("shiftleft(1L, other_place)")).alias("known"))
    blocks = others.groupBy("other_block").agg(F.bit_or("other_avid").alias("block_avid"))
    parts = gems.join(F.broadcast(blocks), F.expr("gem_avid & block_avid != 0")).repartition("gem_key", "other_block")
    rest = parts.join(known, ["gem_key", "other_block"], "left").join(others.where("other_avid != 0"), "other_block").where(
        "gem_key != other_key and gem_avid & other_avid != 0 and getbit(coalesce(known, 0L), other_place) = 0")

    columns = ["gem_key", "other_key", "gem_readers", "other_readers", "gem_avid", "other_avid"]
    pairs = counted.select(*columns, "counted").unionByName(rest.select(*columns, F.lit(0).cast("bigint").alias("counted")))
    pairs = pairs.withColumn("shared_readers", F.col("counted") + F.expr("bit_count(gem_avid & other_avid)"))
    either = F.col("gem_readers") + F.col("other_readers") - F.col("shared_readers")
    return pairs.select("gem_key", "other_key", "shared_readers", (F.col("shared_readers") / either).alias("overlap"))


def missing_catalog_books(catalog: DataFrame, exchange: DataFrame, stem_ratings: DataFrame) -> DataFrame:
    """Community-rated ISBN stems that no catalog line has, with title and author of
    the first exchange listing by ISBN, title and author."""
    keys = catalog_keys(catalog)
    known = keys.select(F.explode(F.array(isbn_stem("isbn_clean"), isbn_stem("isbn13_clean"))).alias("stem")).distinct()
    order = F.struct("isbn", F.isnull("book_title"), "book_title", F.isnull("book_author"), "book_author")
    listed = clean_exchange_books(exchange).groupBy(isbn_stem("isbn").alias("stem")).agg(F.min(order).alias("first"))
    return stem_ratings.join(known, "stem", "left_anti").join(listed, "stem", "left").select(
        "stem", F.col("first.book_title").alias("title"), F.col("first.book_author").alias("author"),
        F.col("bc_rating_normalized").alias("bc_rating"), "bc_rating_count")


PRIORITY_BOOKS_SQL = f"""WITH m AS (SELECT * FROM ({BUILD_MASTER_SQL})
  WHERE publisher IS NOT NULL AND engagement_score IS NOT NULL AND rating_gap IS NOT NULL)
SELECT book_key, publisher, title, authors, engagement_score, rating_gap FROM m AS a
WHERE NOT EXISTS (SELECT 1 FROM m AS b WHERE b.publisher = a.publisher
  AND b.engagement_score >= a.engagement_score AND b.rating_gap >= a.rating_gap
  AND (b.engagement_score > a.engagement_score OR b.rating_gap > a.rating_gap))"""

GEM_READER_OVERLAP_SQL = f"""WITH m AS (SELECT * FROM ({BUILD_MASTER_SQL}) WHERE bc_rating IS NOT NULL),
r AS (SELECT DISTINCT user_id, book_key, book_category FROM ({ENRICH_RATINGS_SQL}) e JOIN m ON e.isbn_clean = m.isbn
  WHERE user_id IS NOT NULL),
n AS (SELECT book_key, count(*) AS readers FROM r GROUP BY 1),
s AS (SELECT g.book_key AS gem_key, o.book_key AS other_key, count(*) AS shared_readers
  FROM r g JOIN r o ON g.user_id = o.user_id AND g.book_key <> o.book_key WHERE g.book_category = 'Hidden Gem' GROUP BY 1, 2)
SELECT gem_key, other_key, shared_readers, shared_readers / (a.readers + b.readers - shared_readers) AS overlap
FROM s JOIN n a ON a.book_key = gem_key JOIN n b ON b.book_key = other_key"""

MISSING_CATALOG_BOOKS_SQL = f"""WITH k AS ({CATALOG_KEYS_SQL}),
x AS (SELECT {stem('isbn')} AS stem, book_title, book_author,
  row_number() OVER (PARTITION BY {stem('isbn')} ORDER BY isbn, book_title NULLS LAST, book_author NULLS LAST) AS place
  FROM ({CLEAN_EXCHANGE_BOOKS_SQL}))
SELECT c.stem, book_title AS title, book_author AS author, bc_rating_normalized AS bc_rating, bc_rating_count
FROM ({ISBN_BRIDGE_COMMUNITY_SQL}) c LEFT JOIN x ON x.stem = c.stem AND place = 1
WHERE NOT EXISTS (SELECT 1 FROM k WHERE {stem('isbn_clean')} = c.stem OR {stem('isbn13_clean')} = c.stem)"""
