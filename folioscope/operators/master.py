"""The master dataset: cleaned books joined to community ratings, scored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.functions import book_category, engagement_score, isbn_stem, rating_gap

MASTER_COLUMNS = (
    "book_key", "isbn", "title", "authors", "goodreads_rating", "goodreads_review_count",
    "page_count", "publisher", "is_uk_publisher", "bc_rating", "bc_rating_count",
    "bc_rating_stddev", "rating_gap", "book_category", "engagement_score",
)

_BOOK_SIDE = (
    "book_key", "isbn", "title", "authors", "goodreads_rating", "goodreads_review_count",
    "page_count", "publisher", "is_uk_publisher",
)


def score_master(joined: DataFrame) -> DataFrame:
    """Keep UK-published or matched books and derive gap, category and score."""
    matched = F.col("bc_rating_count").isNotNull()
    return joined.where(F.col("is_uk_publisher") | matched).select(
        *_BOOK_SIDE,
        "bc_rating",
        "bc_rating_count",
        "bc_rating_stddev",
        rating_gap("bc_rating", "goodreads_rating").alias("rating_gap"),
        book_category("bc_rating", "goodreads_review_count").alias("book_category"),
        engagement_score("goodreads_rating", "goodreads_review_count").alias("engagement_score"),
    )


def _community_side(community: DataFrame, key: str) -> DataFrame:
    return community.select(
        F.col(key).alias("_match_key"),
        F.col("bc_rating_normalized").alias("bc_rating"),
        "bc_rating_count",
        "bc_rating_stddev",
    )


def build_master(books: DataFrame, community: DataFrame) -> DataFrame:
    """Join books to community ratings on exact ISBN text (no ISBN-10/13
    bridging; composite-key books have a null isbn and never match).

    Both sides hold one row per key, so the left join cannot fan out. The
    community side is aggregated before the join, which keeps it to one row
    per ISBN however skewed the ratings are.
    """
    joined = books.select(*_BOOK_SIDE).join(
        _community_side(community, "isbn"), F.col("isbn") == F.col("_match_key"), "left"
    )
    return score_master(joined)


def build_master_by_stem(books: DataFrame, stem_community: DataFrame) -> DataFrame:
    """As ``build_master``, matching a book's ISBN stem to community ratings
    aggregated per stem, so ISBN-10 and ISBN-13 ratings count together."""
    b = books.select(*_BOOK_SIDE).withColumn("_stem", isbn_stem("isbn"))
    joined = b.join(
        _community_side(stem_community, "stem"), F.col("_stem") == F.col("_match_key"), "left"
    )
    return score_master(joined)
