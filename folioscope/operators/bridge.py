"""ISBN-10 / ISBN-13 bridging through the shared twelve-character stem.

A reader usually rates a book under one ISBN form, so exact ISBN text
splits one book's ratings in two. Aggregating per stem counts both forms
together; the stem is computed per rating row inside the scan stage, so the
bridged aggregate costs the same single histogram shuffle as the exact one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope import settings
from folioscope.functions import isbn_stem
from folioscope.operators.community import community_from_histogram, explicit_ratings
from folioscope.operators.master import build_master_by_stem
from folioscope.operators.rating_stats import rating_histogram


def stem_community_ratings(ratings: DataFrame, min_votes: int = settings.MIN_COMMUNITY_VOTES) -> DataFrame:
    """Community statistics per ISBN stem with at least ``min_votes`` ratings."""
    e = explicit_ratings(ratings).select(isbn_stem("isbn_clean").alias("stem"), "rating")
    return community_from_histogram(rating_histogram(e, ["stem"]), "stem", min_votes)


def bridged_master(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Master with books matched to community ratings by ISBN stem."""
    return build_master_by_stem(books, stem_community_ratings(ratings))


def isbn_coverage(books: DataFrame, community: DataFrame, stem_community: DataFrame,
                  exchange_clean: DataFrame) -> DataFrame:
    """How many books with an ISBN find community ratings and exchange
    listings by exact ISBN versus by stem. Each lookup side is reduced to
    its distinct keys first, so the left joins cannot fan out."""
    b = books.where(F.col("isbn").isNotNull()).select("isbn", isbn_stem("isbn").alias("stem"))

    def flag(df: DataFrame, left_key: str, right: DataFrame, right_key: str, name: str) -> DataFrame:
        keys = right.select(F.col(right_key).alias(left_key)).where(F.col(left_key).isNotNull()).distinct()
        return df.join(keys.withColumn(name, F.lit(True)), left_key, "left")

    ex_stems = exchange_clean.select(isbn_stem("isbn").alias("ex_stem"))
    flagged = flag(b, "isbn", community, "isbn", "c_exact")
    flagged = flag(flagged, "stem", stem_community, "stem", "c_stem")
    flagged = flag(flagged, "isbn", exchange_clean, "isbn", "e_exact")
    flagged = flag(flagged, "stem", ex_stems, "ex_stem", "e_stem")
    return flagged.agg(
        F.count(F.lit(1)).alias("books_with_isbn"),
        F.count_if(F.col("c_exact").isNotNull()).alias("community_exact"),
        F.count_if(F.col("c_stem").isNotNull()).alias("community_stem"),
        F.count_if(F.col("e_exact").isNotNull()).alias("exchange_exact"),
        F.count_if(F.col("e_stem").isNotNull()).alias("exchange_stem"),
    )
