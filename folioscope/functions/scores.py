"""Derived book metrics: rating gap, category and engagement score."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from folioscope import settings
from folioscope.functions._col import as_col


def rating_gap(community, catalog) -> Column:
    """Community rating minus catalog rating; null when either is missing."""
    return as_col(community) - as_col(catalog)


def book_category(rating, reviews, high=settings.HIGH_RATING, low=settings.LOW_RATING,
                  popular=settings.POPULAR_REVIEWS) -> Column:
    """'Hidden Gem' (rating >= high, reviews < popular), 'Popular Favorite'
    (rating >= high otherwise), 'Underperformer' (rating < low), else
    'Average' - unmatched books (null rating) included."""
    rating, reviews = as_col(rating), as_col(reviews)
    return (
        F.when((rating >= high) & (reviews < popular), F.lit(settings.HIDDEN_GEM))
        .when(rating >= high, F.lit(settings.POPULAR_FAVORITE))
        .when(rating < low, F.lit(settings.UNDERPERFORMER))
        .otherwise(F.lit(settings.AVERAGE))
    )


def engagement_score(rating, reviews) -> Column:
    """Catalog rating times log10(reviews + 1); null when reviews + 1 <= 0."""
    base = as_col(reviews).cast("double") + 1
    return F.when(base > 0, as_col(rating) * F.log10(base))


def flag_text(c) -> Column:
    """'True' for true, 1 or the text 'true' in any case; else 'False' (null included)."""
    s = F.lower(as_col(c).cast("string"))
    return F.when(s.isin("true", "1"), F.lit("True")).otherwise(F.lit("False"))
