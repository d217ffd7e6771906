"""Catalog cleaning: keys, validation, keep-first deduplication and audits.

A catalog line is keyed by its preferred ISBN (ISBN-13, else ISBN-10) or,
without one, by a composite title-author key. Lines without a key or with
an unusable average rating are dropped; of the rest, the first line in file
order represents its key. That is the order of ``book_id``, unless the catalog
has the column ``file_order``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope import settings
from folioscope.functions import (
    book_key, canonical_publisher, clean_isbn, null_outside, num, preferred_isbn, to_count,
    uk_publisher_flag,
)

BOOKS_COLUMNS = (
    "book_key", "isbn", "title", "authors", "goodreads_rating", "goodreads_review_count",
    "page_count", "publication_date", "publisher", "language", "is_uk_publisher",
)


def catalog_keys(raw: DataFrame) -> DataFrame:
    """Per catalog line: both cleaned ISBNs, the preferred ISBN and the book key."""
    return (
        raw.select(
            "book_id",
            clean_isbn("isbn").alias("isbn_clean"),
            clean_isbn("isbn13").alias("isbn13_clean"),
            "title",
            "authors",
        )
        .withColumn("isbn_pref", preferred_isbn("isbn13_clean", "isbn_clean"))
        .withColumn("book_key", book_key("isbn_pref", "title", "authors"))
        .select("book_id", "isbn_clean", "isbn13_clean", "isbn_pref", "book_key")
    )


def with_catalog_fields(raw: DataFrame) -> DataFrame:
    """Add keys, typed fields, canonical publisher and the two drop rules.

    Rules that feed other rules (cleaned ISBNs, rating, canonical name) are
    computed into columns first, so each is evaluated once per row."""
    lo, hi = settings.CATALOG_RATING_RANGE
    line = F.struct("file_order", "book_id") if "file_order" in raw.columns else F.col("book_id")
    parsed = raw.select(
        "book_id",
        line.alias("line"),
        "title",
        "authors",
        "average_rating",
        "publication_date",
        "language_code",
        clean_isbn("isbn").alias("isbn_clean"),
        clean_isbn("isbn13").alias("isbn13_clean"),
        num("average_rating").alias("goodreads_rating"),
        to_count("ratings_count").alias("goodreads_review_count"),
        null_outside("num_pages", *settings.PAGE_RANGE).alias("page_count"),
        canonical_publisher("publisher").alias("publisher"),
    )
    return (
        parsed.withColumn("isbn_pref", preferred_isbn("isbn13_clean", "isbn_clean"))
        .withColumn("book_key", book_key("isbn_pref", "title", "authors"))
        .withColumn("is_uk_publisher", uk_publisher_flag("publisher"))
        .withColumn("rating_ok", F.coalesce(F.col("goodreads_rating").between(lo, hi), F.lit(False)))
    )


def valid_catalog_rows(raw: DataFrame) -> DataFrame:
    """Keyed lines with a usable rating, before deduplication."""
    return with_catalog_fields(raw).where(F.col("book_key").isNotNull() & F.col("rating_ok"))


def _books_projection(df: DataFrame) -> DataFrame:
    return df.select(
        "book_key",
        F.col("isbn_pref").alias("isbn"),
        "title",
        "authors",
        "goodreads_rating",
        "goodreads_review_count",
        "page_count",
        "publication_date",
        "publisher",
        F.col("language_code").alias("language"),
        "is_uk_publisher",
    )


def clean_catalog(raw: DataFrame) -> DataFrame:
    """The ``books`` stage table: one typed row per book_key.

    Keep-first is a row_number window limited to 1 per key, which Spark
    evaluates as a partial group limit before the shuffle and a final one
    after it, so even a key shared by a large share of lines ships one row
    per map task.
    """
    first = Window.partitionBy("book_key").orderBy("line")
    kept = (
        valid_catalog_rows(raw)
        .withColumn("_rn", F.row_number().over(first))
        .where(F.col("_rn") == 1)
    )
    return _books_projection(kept)


def first_lines(valid: DataFrame) -> DataFrame:
    """The kept line of every key (map-side combined)."""
    return valid.groupBy("book_key").agg(F.min("line").alias("line")).select("line")


def annotate_catalog(raw: DataFrame) -> DataFrame:
    """Every catalog line with its fields, drop rules and whether it is kept.

    The kept lines are found by a grouped minimum and joined back on the
    unique line, so a hot key never concentrates in one task.
    """
    fields = with_catalog_fields(raw)
    valid = fields.where(F.col("book_key").isNotNull() & F.col("rating_ok"))
    kept = first_lines(valid).withColumn("is_kept", F.lit(True))
    return fields.join(kept, "line", "left").withColumn(
        "is_kept", F.coalesce(F.col("is_kept"), F.lit(False))
    )


def books_from_annotated(ann: DataFrame) -> DataFrame:
    """The books table from ``annotate_catalog`` output."""
    return _books_projection(ann.where(F.col("is_kept")))


def catalog_rejects(raw: DataFrame, annotated: DataFrame | None = None) -> DataFrame:
    """Quarantine: every line not kept, with the first reason that removes it."""
    ann = annotated if annotated is not None else annotate_catalog(raw)
    reason = (
        F.when(F.col("book_key").isNull(), F.lit("no_key"))
        .when(~F.col("rating_ok"), F.lit("bad_rating"))
        .otherwise(F.lit("duplicate"))
    )
    return ann.where(~F.col("is_kept")).select(
        "book_id", reason.alias("reason"), "book_key",
        F.col("average_rating").alias("raw_average_rating"),
    )


CATALOG_AUDIT_METRICS = (
    "initial_rows", "rows_with_isbn", "rows_without_isbn", "rows_with_key", "rows_without_key",
    "rows_bad_rating", "uk_rows", "duplicate_rows", "final_rows", "rows_removed",
    "percent_removed", "final_with_isbn", "final_uk_rows",
)


def catalog_audit(raw: DataFrame, annotated: DataFrame | None = None) -> DataFrame:
    """Funnel counts of the cleaning, as (metric, value) rows, from one pass."""
    ann = annotated if annotated is not None else annotate_catalog(raw)
    keyed = F.col("book_key").isNotNull()
    left = keyed & F.col("rating_ok")
    kept = F.col("is_kept")
    counts = ann.agg(
        F.count(F.lit(1)).alias("initial_rows"),
        F.count_if(F.col("isbn_pref").isNotNull()).alias("rows_with_isbn"),
        F.count_if(keyed).alias("rows_with_key"),
        F.count_if(keyed & ~F.col("rating_ok")).alias("rows_bad_rating"),
        F.count_if(left & F.col("is_uk_publisher")).alias("uk_rows"),
        F.count_if(left & ~kept).alias("duplicate_rows"),
        F.count_if(kept).alias("final_rows"),
        F.count_if(kept & F.col("isbn_pref").isNotNull()).alias("final_with_isbn"),
        F.count_if(kept & F.col("is_uk_publisher")).alias("final_uk_rows"),
    )
    wide = counts.select(
        "*",
        (F.col("initial_rows") - F.col("rows_with_isbn")).alias("rows_without_isbn"),
        (F.col("initial_rows") - F.col("rows_with_key")).alias("rows_without_key"),
        (F.col("initial_rows") - F.col("final_rows")).alias("rows_removed"),
        F.try_divide(
            (F.col("initial_rows") - F.col("final_rows")) * 100.0, F.col("initial_rows")
        ).alias("percent_removed"),
    ).select([F.col(m).cast("double").alias(m) for m in CATALOG_AUDIT_METRICS])
    return wide.unpivot([], list(CATALOG_AUDIT_METRICS), "metric", "value")


def publisher_canonical_map(raw: DataFrame) -> DataFrame:
    """Each raw publisher spelling (null included) with its canonical name,
    UK flag and line count. Rules run once per distinct spelling."""
    counts = raw.groupBy(F.col("publisher").alias("raw_publisher")).agg(
        F.count(F.lit(1)).alias("book_rows")
    )
    return (
        counts.withColumn("canonical_publisher", canonical_publisher("raw_publisher"))
        .withColumn("is_uk_publisher", uk_publisher_flag("canonical_publisher"))
        .select("raw_publisher", "canonical_publisher", "is_uk_publisher", "book_rows")
    )


def distinct_publishers(raw: DataFrame) -> DataFrame:
    """Exact number of distinct canonical publishers among valid lines, before dedup."""
    return valid_catalog_rows(raw).agg(
        F.count_distinct("publisher").alias("publisher_count")
    )
