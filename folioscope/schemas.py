"""Schemas of the stage tables handed from one job to the next."""

from pyspark.sql.types import (
    BooleanType, DoubleType, LongType, StringType, StructField, StructType,
)


def _schema(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


S, D, L, B = StringType(), DoubleType(), LongType(), BooleanType()

BOOKS = _schema(
    ("book_key", S), ("isbn", S), ("title", S), ("authors", S), ("goodreads_rating", D),
    ("goodreads_review_count", L), ("page_count", D), ("publication_date", S), ("publisher", S),
    ("language", S), ("is_uk_publisher", B),
)

COMMUNITY = _schema(
    ("isbn", S), ("bc_rating_avg", D), ("bc_rating_count", L), ("bc_rating_stddev", D),
    ("bc_rating_median", D), ("bc_rating_normalized", D),
)

USERS = _schema(
    ("user_id", L), ("location", S), ("age", D), ("age_group", S), ("country", S), ("is_uk", B),
)

ENRICHED = _schema(
    ("user_id", L), ("isbn", S), ("rating", L), ("isbn_clean", S), ("age_group", S),
    ("country", S), ("is_uk", B),
)

DEMOGRAPHIC = _schema(("isbn", S), ("age_group", S), ("rating_avg", D), ("rating_count", L))

MASTER = _schema(
    ("book_key", S), ("isbn", S), ("title", S), ("authors", S), ("goodreads_rating", D),
    ("goodreads_review_count", L), ("page_count", D), ("publisher", S), ("is_uk_publisher", B),
    ("bc_rating", D), ("bc_rating_count", L), ("bc_rating_stddev", D), ("rating_gap", D),
    ("book_category", S), ("engagement_score", D),
)

STAGE_SCHEMAS = {
    "books": BOOKS,
    "community_ratings": COMMUNITY,
    "users": USERS,
    "enriched_ratings": ENRICHED,
    "demographic_ratings": DEMOGRAPHIC,
    "master": MASTER,
}
