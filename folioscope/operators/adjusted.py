"""Book ratings adjusted for how strict or generous their readers are.

Each book and each reader gets a deviation from the mean of all ratings. Together they
minimise the squared errors of ``mean + book + reader`` plus ``PENALTY`` times the
squared deviations, which keeps those with few ratings near 0.

For given book deviations the best reader deviations are a weighted mean, so a linear
system over the books alone remains. Conjugate gradients solve it. A step joins the
ratings to one number per book, sums by reader, joins back and sums by book; only
totals reach the driver. The sums combine before they are shuffled, so a book or reader
with very many ratings costs no task more than its share. The ratings themselves are
dealt by book and by reader once and kept on disk; steps move only the sums.
"""

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope import settings
from folioscope.operators.community import explicit_ratings
from folioscope.sources.workspace import materialize

PENALTY = 5.0
#: The fit ends when its error has shrunk by this factor.
PRECISION = 1e-10
MOST_STEPS = 500


def _dealt(cells: DataFrame, key: str) -> DataFrame:
    """``cells`` with those of one ``key`` together, as joins on it need them."""
    return cells.repartition(int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def _through_readers(rows: DataFrame, value: Column, by_reader: DataFrame) -> DataFrame:
    """Per book, what the readers' penalised means of ``value`` sum up to."""
    totals = rows.groupBy("user_id").agg(F.sum(value).alias("total"))
    return by_reader.join(totals, "user_id").groupBy("book").agg(
        F.sum(F.col("n") * F.col("total") / (F.col("given") + PENALTY)).alias("through"))


def _total(rows: DataFrame, value: Column) -> float:
    return rows.agg(F.sum(value)).first()[0] or 0.0


def book_deviations(cells: DataFrame) -> DataFrame:
    """``(isbn, n, deviation)`` from ``(isbn, user_id, n, excess)``: the number of a
    reader's ratings of a book and their sum above the mean."""
    weight = F.col("n") + PENALTY
    # Books get short numbers, as these travel in each step.
    sums = materialize(cells.groupBy("isbn").agg(F.sum("n").alias("n"), F.sum("excess").alias("excess")).withColumn(
        "book", F.monotonically_increasing_id()), "books")
    numbered = cells.join(sums.select("isbn", "book"), "isbn").select("book", "user_id", "n", "excess")
    by_book = _dealt(numbered, "book").persist(StorageLevel.DISK_ONLY)
    by_reader = _dealt(by_book.select("book", "user_id", "n"), "user_id").withColumn(
        "given", F.sum("n").over(Window.partitionBy("user_id"))).persist(StorageLevel.DISK_ONLY)
    left = F.col("excess") - F.col("through")
    books = materialize(sums.join(_through_readers(by_book, F.col("excess"), by_reader), "book").select(
        "isbn", "book", "n", F.lit(0.0).alias("deviation"), left.alias("left"), (left / weight).alias("step")), "deviations")
    error = first_error = _total(books, F.col("left") ** 2 / weight)
    for _ in range(MOST_STEPS):
        if error <= first_error * PRECISION ** 2:
            by_book.unpersist()
            by_reader.unpersist()
            return books.select("isbn", "n", "deviation")
        moved = _through_readers(by_book.join(books.select("book", "step"), "book"), F.col("n") * F.col("step"), by_reader)
        books = materialize(books.join(moved, "book").withColumn("change", weight * F.col("step") - F.col("through")), "change")
        length = error / _total(books, F.col("step") * F.col("change"))
        books = books.withColumns({"deviation": F.col("deviation") + length * F.col("step"),
                                   "left": F.col("left") - length * F.col("change")})
        before, error = error, _total(books, F.col("left") ** 2 / weight)
        books = books.withColumn("step", F.col("left") / weight + error / before * F.col("step")).drop("through", "change")
    raise ArithmeticError(f"no fit within {MOST_STEPS} steps")


def reader_adjusted_ratings(ratings: DataFrame, min_votes: int = settings.MIN_COMMUNITY_VOTES) -> DataFrame:
    """Plain and adjusted rating, on the catalog's scale, of each cleaned ISBN with at
    least ``min_votes`` explicit ratings by known readers. Others take part in the fit.
    Repeated ratings count each time. Adjusted ratings may lie outside the scale."""
    known = explicit_ratings(ratings).where("user_id is not null")
    cells = materialize(known.groupBy(F.col("isbn_clean").alias("isbn"), "user_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")), "cells")
    mean = _total(cells, F.col("total")) / (_total(cells, F.col("n")) or 1)
    fitted = book_deviations(cells.withColumn("excess", F.col("total") - mean * F.col("n")))
    plain = cells.groupBy("isbn").agg((F.sum("total") / F.sum("n") / settings.COMMUNITY_SCALE_DIVISOR).alias("plain_rating"))
    return fitted.where(F.col("n") >= min_votes).join(plain, "isbn").select(
        "isbn", F.col("n").alias("rating_count"), "plain_rating",
        ((mean + F.col("deviation")) / settings.COMMUNITY_SCALE_DIVISOR).alias("adjusted_rating"))
