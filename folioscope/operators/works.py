"""Works across editions, series across volumes, and publishers across countries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope import settings
from folioscope.operators.community import clean_exchange_books
from folioscope.operators.duckdb_sql import BUILD_MASTER_SQL, CLEAN_CATALOG_SQL, CLEAN_EXCHANGE_BOOKS_SQL, ENRICH_RATINGS_SQL

#: A title's last bracket, closed by its end: a series name and a volume number.
VOLUME = r"\(([^(]*)#([0-9]{1,9})\)\z"
SPACE = r"(?U)\s"


def _letters(text: Column) -> Column:
    """Upper case, letters and digits only; null if nothing is left."""
    return F.nullif(F.regexp_replace(F.upper(text), r"[^\p{L}\p{Nd}]", ""), F.lit(""))


def _work() -> Column:
    """The same for all editions of a work: title and first author. A book without
    either is a work of its own."""
    named = F.concat(F.lit("work "), _letters(F.col("title")), F.lit(" "), _letters(F.split("authors", "[/,]")[0]))
    return F.coalesce(named, F.concat(F.lit("book "), "book_key"))


def gem_edition_check(master: DataFrame, books: DataFrame) -> DataFrame:
    """Hidden gems with the number of editions of their work, all their reviews, and
    whether these are still few enough for a gem."""
    works = books.groupBy(_work().alias("work")).agg(
        F.count("*").alias("edition_count"), F.coalesce(F.sum("goodreads_review_count"), F.lit(0)).alias("total_review_count"))
    gems = master.where(F.col("book_category") == settings.HIDDEN_GEM).select("book_key", "title", _work().alias("work"))
    return gems.join(works, "work").select(
        "book_key", "title", "edition_count", "total_review_count",
        (F.col("total_review_count") < settings.POPULAR_REVIEWS).alias("still_gem"))


def _volumes(titles: DataFrame, title: str) -> DataFrame:
    """Rows whose title names a volume, with ``series`` and ``volume``."""
    text = F.regexp_replace(title, rf"{SPACE}+\z", "")
    name = F.regexp_replace(F.regexp_extract(text, VOLUME, 1), rf"(?U)^[\s,]+|[\s,]+\z", "")
    rows = titles.where(text.rlike(VOLUME)).withColumns({
        "series": F.regexp_replace(F.upper(name), rf"{SPACE}+", " "), "volume": F.regexp_extract(text, VOLUME, 2).cast("bigint")})
    return rows.where("series != ''")


def series_gaps(catalog: DataFrame, exchange: DataFrame) -> DataFrame:
    """Volumes that the catalog lacks of series that it carries, each with the first
    exchange listing by ISBN, title and author."""
    carried = _volumes(catalog.select("title"), "title").select("series", "volume").distinct()
    order = F.struct("isbn", F.isnull("book_title"), "book_title", F.isnull("book_author"), "book_author")
    listed = _volumes(clean_exchange_books(exchange), "book_title").groupBy("series", "volume").agg(F.min(order).alias("first"))
    counts = carried.groupBy("series").agg(F.count("*").alias("carried_count"))
    return listed.join(carried, ["series", "volume"], "left_anti").join(counts, "series").select(
        "series", "volume", "carried_count", "first.isbn",
        F.col("first.book_title").alias("title"), F.col("first.book_author").alias("author"))


def publisher_market_reach(enriched: DataFrame, books: DataFrame) -> DataFrame:
    """Ratings, readers and books of each publisher in each country. ``affinity`` is
    the country's share of the publisher's ratings over its share of all."""
    published = books.where("isbn is not null and publisher is not null").select(F.col("isbn").alias("isbn_clean"), "publisher")
    rows = enriched.where("country is not null").select("isbn_clean", "user_id", "country", "rating").join(published, "isbn_clean")
    cells = rows.groupBy("publisher", "country").agg(
        F.count("*").alias("rating_count"), F.count_distinct("user_id").alias("reader_count"),
        F.count_distinct("isbn_clean").alias("book_count"), F.avg("rating").alias("avg_rating"))
    of_publisher, of_country = (F.sum("rating_count").over(Window.partitionBy(c)) for c in ("publisher", "country"))
    total = rows.groupBy().agg(F.count("*").alias("n")).scalar()
    return cells.withColumn("affinity", F.col("rating_count") / of_publisher / (of_country / total))


_WORK_SQL = """coalesce('work ' || nullif(regexp_replace(upper(title), '[^\\p{L}\\p{Nd}]', '', 'g'), '') || ' '
  || nullif(regexp_replace(upper(regexp_extract(authors, '^[^/,]*')), '[^\\p{L}\\p{Nd}]', '', 'g'), ''), 'book ' || book_key)"""
GEM_EDITION_CHECK_SQL = f"""WITH b AS (SELECT *, {_WORK_SQL} AS work FROM ({CLEAN_CATALOG_SQL})),
w AS (SELECT work, count(*) AS n, CAST(sum(goodreads_review_count) AS BIGINT) AS reviews FROM b GROUP BY 1)
SELECT m.book_key, m.title, n, reviews, reviews < 500
FROM ({BUILD_MASTER_SQL}) m JOIN b USING (book_key) JOIN w USING (work) WHERE book_category = 'Hidden Gem'"""


def _volumes_sql(table: str, title: str) -> str:
    parts = f"""regexp_extract(regexp_replace({title}, '\\s+$', ''), '\\(([^(]*)#([0-9]{{1,9}})\\)$', ['name', 'n'])"""
    return f"""SELECT *, regexp_replace(upper(regexp_replace(v.name, '^[\\s,]+|[\\s,]+$', '', 'g')), '\\s+', ' ', 'g') AS series,
  CAST(v.n AS BIGINT) AS volume FROM (SELECT *, {parts} AS v FROM {table}) WHERE v.n <> '' AND trim(v.name, ' ,') <> ''"""


SERIES_GAPS_SQL = f"""WITH c AS ({_volumes_sql('catalog_books', 'title')}),
x AS (SELECT *, row_number() OVER (PARTITION BY series, volume ORDER BY isbn, book_title, book_author NULLS LAST) AS place
  FROM ({_volumes_sql(f'({CLEAN_EXCHANGE_BOOKS_SQL})', 'book_title')}))
SELECT series, volume, (SELECT count(DISTINCT volume) FROM c WHERE c.series = x.series), isbn, book_title, book_author
FROM x WHERE place = 1 AND series IN (SELECT series FROM c) AND (series, volume) NOT IN (SELECT (series, volume) FROM c)"""

PUBLISHER_MARKET_REACH_SQL = f"""WITH r AS (SELECT e.*, b.publisher FROM ({ENRICH_RATINGS_SQL}) e JOIN ({CLEAN_CATALOG_SQL}) b
  ON e.isbn_clean = b.isbn WHERE e.country IS NOT NULL AND b.publisher IS NOT NULL)
SELECT publisher, country, count(*), count(DISTINCT user_id), count(DISTINCT isbn_clean), avg(rating),
  count(*) * (SELECT count(*) FROM r) / (SELECT count(*) FROM r p WHERE p.publisher = r.publisher)
  / (SELECT count(*) FROM r c WHERE c.country = r.country)
FROM r GROUP BY 1, 2"""
