"""BI extract and the dashboard tables built on it.

The extract renames master columns to display labels, fills the community
fields of unmatched books with 0 and spells the UK flag as 'True'/'False'.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope import settings
from folioscope.functions import flag_text, r2
from folioscope.operators.ranking import global_rank
from folioscope.operators.reports import hidden_gem_rows

# master column -> BI label, in extract order.
BI_LABELS = (
    ("book_key", "Book Key"),
    ("isbn", "ISBN"),
    ("title", "Title"),
    ("authors", "Authors"),
    ("goodreads_rating", "Goodreads Rating"),
    ("goodreads_review_count", "Goodreads Review Count"),
    ("bc_rating", "Community Rating"),
    ("bc_rating_count", "Community Rating Count"),
    ("bc_rating_stddev", "Rating Std Dev"),
    ("rating_gap", "Rating Gap"),
    ("book_category", "Book Category"),
    ("engagement_score", "Engagement Score"),
    ("publisher", "Publisher"),
    ("is_uk_publisher", "Is UK Publisher"),
    ("page_count", "Page Count"),
    ("language", "Language"),
)


def bi_labels(master: DataFrame) -> DataFrame:
    """Rename and order the master columns that are present."""
    present = set(master.columns)
    return master.select([F.col(src).alias(label) for src, label in BI_LABELS if src in present])


def bi_fill_defaults(df: DataFrame) -> DataFrame:
    """Unmatched books: community rating, count and gap 0; category 'No Category'."""
    fills = {"Community Rating": 0.0, "Community Rating Count": 0, "Rating Gap": 0.0}
    out = df.fillna({k: v for k, v in fills.items() if k in df.columns})
    if "Book Category" in df.columns:
        out = out.fillna({"Book Category": settings.NO_CATEGORY})
    return out


def bi_export(master: DataFrame) -> DataFrame:
    """The BI extract: labels, defaults, text UK flag and two derived columns."""
    out = bi_fill_defaults(bi_labels(master))
    if "Is UK Publisher" in out.columns:
        out = out.withColumn("Is UK Publisher", flag_text("Is UK Publisher"))
    return out.withColumn("Has Community Rating", F.col("Community Rating") > 0).withColumn(
        "Rating Difference Abs", F.abs(F.col("Rating Gap")).cast("double")
    )


BI_SUMMARY_METRICS = (
    "Total Books", "Books with Community Ratings", "UK Publisher Books",
    "Average Goodreads Rating", "Average Community Rating", "Hidden Gems", "Popular Favorites",
)


def bi_summary(extract: DataFrame) -> DataFrame:
    """Seven (Metric, Value) headline rows; gems are counted by category."""
    cr = F.col("Community Rating")
    cat = F.col("Book Category")
    wide = extract.agg(
        F.count(F.lit(1)).cast("double").alias("Total Books"),
        F.count_if("Has Community Rating").cast("double").alias("Books with Community Ratings"),
        F.count_if(F.col("Is UK Publisher") == "True").cast("double").alias("UK Publisher Books"),
        F.avg("Goodreads Rating").alias("Average Goodreads Rating"),
        F.avg(F.when(cr > 0, cr)).alias("Average Community Rating"),
        F.count_if(cat == settings.HIDDEN_GEM).cast("double").alias("Hidden Gems"),
        F.count_if(cat == settings.POPULAR_FAVORITE).cast("double").alias("Popular Favorites"),
    )
    return wide.unpivot([], [F.col(f"`{m}`") for m in BI_SUMMARY_METRICS], "Metric", "Value")


def publisher_performance(extract: DataFrame) -> DataFrame:
    """All named publishers: rounded mean rating, reviews and engagement, and
    titled-book count; ranked by rounded engagement."""
    stats = (
        extract.where(F.col("Publisher").isNotNull())
        .groupBy("Publisher")
        .agg(
            r2(F.avg("Goodreads Rating")).alias("Avg Rating"),
            r2(F.avg("Goodreads Review Count")).alias("Avg Reviews"),
            r2(F.avg("Engagement Score")).alias("Avg Engagement"),
            F.count("Title").alias("Book Count"),
        )
    )
    order = [F.col("Avg Engagement").desc_nulls_last(), F.col("Publisher").asc()]
    return global_rank(stats, order, rank_col="Rank").select(
        "Rank", "Publisher", "Avg Rating", "Avg Reviews", "Avg Engagement", "Book Count"
    )


def publisher_category_engagement(extract: DataFrame) -> DataFrame:
    """Mean engagement per UK publisher and book category (not rounded)."""
    return (
        extract.where(F.col("Is UK Publisher") == "True")
        .groupBy(F.col("Publisher").alias("publisher"), F.col("Book Category").alias("book_category"))
        .agg(
            F.avg("Engagement Score").alias("avg_engagement"),
            F.count(F.lit(1)).alias("book_count"),
        )
    )


def rating_scatter(extract: DataFrame) -> DataFrame:
    """Catalog against community rating per book, with reviews and category."""
    return extract.select(
        F.col("Book Key").alias("book_key"),
        F.col("Goodreads Rating").alias("goodreads_rating"),
        F.col("Community Rating").alias("community_rating"),
        F.col("Goodreads Review Count").alias("goodreads_review_count"),
        F.col("Book Category").alias("book_category"),
    )


def hidden_gem_table(extract: DataFrame) -> DataFrame:
    """Books of the Hidden Gem category, best community rating first."""
    gems = extract.where(F.col("Book Category") == settings.HIDDEN_GEM).select(
        F.col("Book Key").alias("book_key"),
        F.col("Title").alias("title"),
        F.col("Authors").alias("authors"),
        F.col("Community Rating").alias("community_rating"),
        F.col("Goodreads Review Count").alias("goodreads_review_count"),
    )
    order = [F.col("community_rating").desc(), F.col("book_key").asc()]
    return global_rank(gems, order).select(
        "rank", "book_key", "title", "authors", "community_rating", "goodreads_review_count"
    )


def gems_by_publisher(master: DataFrame, min_rating=settings.GEM_MIN_RATING,
                      max_reviews=settings.GEM_MAX_REVIEWS,
                      min_votes=settings.GEM_MIN_VOTES) -> DataFrame:
    """Hidden-gems report rows per named publisher under adjustable thresholds."""
    return (
        hidden_gem_rows(master, min_rating, max_reviews, min_votes)
        .where(F.col("publisher").isNotNull())
        .groupBy("publisher")
        .agg(F.count(F.lit(1)).alias("gem_count"), F.avg("bc_rating").alias("avg_bc_rating"))
    )
