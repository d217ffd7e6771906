"""Reports over the master dataset and the demographic segments.

Orderings end with a key, so ties are deterministic; nulls sort last.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope import settings
from folioscope.functions import first_author, publication_year, r2, strip
from folioscope.operators.ranking import global_rank, top_n


def master_summary(master: DataFrame) -> DataFrame:
    """Total, community-rated and UK-publisher book counts."""
    return master.agg(
        F.count(F.lit(1)).alias("total_books"),
        F.count("bc_rating").alias("community_rated_books"),
        F.count_if("is_uk_publisher").alias("uk_books"),
    )


def top_engagement(master: DataFrame, n: int = settings.TOP_N) -> DataFrame:
    """The n books with the highest engagement score."""
    order = [F.col("engagement_score").desc_nulls_last(), F.col("book_key").asc()]
    return top_n(master, order, n).select(
        "rank", "book_key", "title", "authors", "goodreads_rating", "bc_rating", "engagement_score"
    )


def rating_comparison(master: DataFrame) -> DataFrame:
    """Every community-rated book with ``rating_difference`` (= rating_gap)."""
    return master.where(F.col("bc_rating").isNotNull()).withColumn(
        "rating_difference", F.col("bc_rating") - F.col("goodreads_rating")
    )


def _gap_report(comparison: DataFrame, keep, order, n: int) -> DataFrame:
    passing = comparison.where(keep)
    # The total is a scalar subquery: computed once, attached as a value.
    total = passing.agg(F.count(F.lit(1))).scalar()
    cols = ["rank", "book_key", "title", "authors", "goodreads_rating", "bc_rating", "rating_difference"]
    return top_n(passing, order, n).select(*cols, total.alias("total_count"))


def community_favorites(master: DataFrame, gap: float = settings.GAP_THRESHOLD,
                        n: int = settings.TOP_N) -> DataFrame:
    """Books the community rates more than ``gap`` above the catalog."""
    order = [F.col("rating_difference").desc(), F.col("book_key").asc()]
    return _gap_report(rating_comparison(master), F.col("rating_difference") > gap, order, n)


def catalog_favorites(master: DataFrame, gap: float = settings.GAP_THRESHOLD,
                      n: int = settings.TOP_N) -> DataFrame:
    """Books the catalog rates more than ``gap`` above the community."""
    order = [F.col("rating_difference").asc(), F.col("book_key").asc()]
    return _gap_report(rating_comparison(master), F.col("rating_difference") < -gap, order, n)


def gem_filter(min_rating=settings.GEM_MIN_RATING, max_reviews=settings.GEM_MAX_REVIEWS,
               min_votes=settings.GEM_MIN_VOTES):
    return (
        (F.col("bc_rating") >= min_rating)
        & (F.col("goodreads_review_count") < max_reviews)
        & (F.col("bc_rating_count") >= min_votes)
    )


def hidden_gem_rows(master: DataFrame, min_rating=settings.GEM_MIN_RATING,
                    max_reviews=settings.GEM_MAX_REVIEWS, min_votes=settings.GEM_MIN_VOTES) -> DataFrame:
    """Unordered rows of the hidden-gems report."""
    return master.where(gem_filter(min_rating, max_reviews, min_votes))


def hidden_gems(master: DataFrame, min_rating=settings.GEM_MIN_RATING,
                max_reviews=settings.GEM_MAX_REVIEWS, min_votes=settings.GEM_MIN_VOTES,
                n: int | None = None) -> DataFrame:
    """Highly rated by the community, few catalog reviews, enough votes;
    best first. ``n=None`` keeps every qualifying row."""
    rows = hidden_gem_rows(master, min_rating, max_reviews, min_votes)
    order = [F.col("bc_rating").desc(), F.col("book_key").asc()]
    ranked = top_n(rows, order, n) if n is not None else global_rank(rows, order)
    return ranked.select(
        "rank", "book_key", "title", "authors", "goodreads_rating", "bc_rating",
        "goodreads_review_count", "bc_rating_count", "publisher",
    )


def uk_publisher_performance(master: DataFrame) -> DataFrame:
    """Per UK publisher: rounded rating mean, count and spread, reviews,
    community rating and engagement; ranked by rounded engagement."""
    stats = (
        master.where(F.col("is_uk_publisher"))
        .groupBy("publisher")
        .agg(
            r2(F.avg("goodreads_rating")).alias("avg_rating"),
            F.count("goodreads_rating").alias("book_count"),
            r2(F.stddev_samp("goodreads_rating")).alias("rating_std"),
            r2(F.avg("goodreads_review_count")).alias("avg_reviews"),
            r2(F.avg("bc_rating")).alias("avg_bc_rating"),
            r2(F.avg("engagement_score")).alias("avg_engagement"),
        )
    )
    order = [F.col("avg_engagement").desc_nulls_last(), F.col("publisher").asc_nulls_last()]
    return global_rank(stats, order).select(
        "rank", "publisher", "avg_rating", "book_count", "rating_std", "avg_reviews",
        "avg_bc_rating", "avg_engagement",
    )


def top_uk_publishers(performance: DataFrame, n: int = settings.TOP_N) -> DataFrame:
    """The first n rows of the UK publisher performance report."""
    return performance.where(F.col("rank") <= n)


def age_group_preferences(demographic: DataFrame) -> DataFrame:
    """Per age group: ISBNs with a cell, unweighted mean of cell means, votes.

    Age groups are a fixed, small set, so ranking them in one window is
    bounded by that set, not by the data.
    """
    per_group = demographic.groupBy("age_group").agg(
        F.count_distinct("isbn").alias("book_count"),
        F.avg("rating_avg").alias("avg_rating"),
        F.sum("rating_count").alias("total_ratings"),
    )
    rank = F.row_number().over(
        Window.orderBy(F.col("avg_rating").desc_nulls_last(), F.col("age_group").asc())
    )
    return per_group.select(
        rank.cast("bigint").alias("rank"), "age_group", "book_count", "avg_rating",
        F.col("total_ratings").cast("bigint").alias("total_ratings"),
    )


EXECUTIVE_METRICS = (
    "Total Books", "Books with Community Ratings", "UK Publisher Books",
    "Average Goodreads Rating", "Average Community Rating", "Books with Rating Gap > 0.5",
    "Hidden Gems Identified",
)


def executive_summary(master: DataFrame, gap: float = settings.GAP_THRESHOLD) -> DataFrame:
    """Seven (metric, value) headline rows of the analysis job; hidden gems
    are counted by the twenty-vote report rule."""
    wide = master.agg(
        F.count(F.lit(1)).cast("double").alias("Total Books"),
        F.count("bc_rating").cast("double").alias("Books with Community Ratings"),
        F.count_if("is_uk_publisher").cast("double").alias("UK Publisher Books"),
        F.avg("goodreads_rating").alias("Average Goodreads Rating"),
        F.avg("bc_rating").alias("Average Community Rating"),
        F.count_if(F.col("rating_gap") > gap).cast("double").alias("Books with Rating Gap > 0.5"),
        F.count_if(gem_filter()).cast("double").alias("Hidden Gems Identified"),
    )
    return wide.unpivot([], [F.col(f"`{m}`") for m in EXECUTIVE_METRICS], "metric", "value")


def _frequencies(df: DataFrame, col: str, count_name: str) -> DataFrame:
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    rank = F.row_number().over(Window.orderBy(F.col(count_name).desc(), F.col(col).asc()))
    return counts.select(rank.cast("bigint").alias("rank"), col, count_name)


def category_frequencies(master: DataFrame) -> DataFrame:
    """Master books per category (a fixed set of four), most frequent first."""
    return _frequencies(master, "book_category", "book_count")


def age_group_frequencies(users: DataFrame) -> DataFrame:
    """Profile rows per age group (a fixed set of six), most frequent first."""
    return _frequencies(users, "age_group", "reader_count")


def country_frequencies(users: DataFrame) -> DataFrame:
    """Profile rows per derived country, with its UK flag."""
    return users.groupBy("country").agg(
        F.first("is_uk").alias("is_uk"), F.count(F.lit(1)).alias("reader_count")
    )


def gems_by_age_group(master: DataFrame, demographic: DataFrame) -> DataFrame:
    """How each age group rates the books of the Hidden Gem category."""
    gems = master.where(F.col("book_category") == settings.HIDDEN_GEM).select("isbn").distinct()
    return (
        demographic.join(gems, "isbn", "left_semi")
        .groupBy("age_group")
        .agg(
            F.count_distinct("isbn").alias("gem_count"),
            F.avg("rating_avg").alias("avg_rating"),
            F.sum("rating_count").cast("bigint").alias("total_ratings"),
        )
    )


def author_rollup(master: DataFrame) -> DataFrame:
    """Master books per first author (text before the first '/' or ',')."""
    fa = strip(first_author("authors"))
    return (
        master.where(F.col("authors").isNotNull())
        .withColumn("first_author", fa)
        .where(F.col("first_author") != "")
        .groupBy("first_author")
        .agg(
            F.count(F.lit(1)).alias("book_count"),
            F.avg("goodreads_rating").alias("avg_goodreads_rating"),
            F.avg("bc_rating").alias("avg_bc_rating"),
            F.count_if(F.col("book_category") == settings.HIDDEN_GEM).alias("hidden_gem_count"),
            F.sum("goodreads_review_count").cast("bigint").alias("total_review_count"),
        )
    )


def publication_year_rollup(books: DataFrame) -> DataFrame:
    """Books per valid publication year with mean rating, reviews and UK count."""
    return (
        books.withColumn("publication_year", publication_year("publication_date"))
        .where(F.col("publication_year").isNotNull())
        .groupBy("publication_year")
        .agg(
            F.count(F.lit(1)).alias("book_count"),
            F.avg("goodreads_rating").alias("avg_goodreads_rating"),
            F.avg("goodreads_review_count").alias("avg_review_count"),
            F.count_if("is_uk_publisher").alias("uk_book_count"),
        )
    )


GEM_GRID = {
    "min_rating": (3.5, 4.0, 4.5),
    "max_reviews": (100, 500, 1000),
    "min_votes": (10, 20, 50),
}


def hidden_gem_threshold_grid(master: DataFrame, grid=GEM_GRID) -> DataFrame:
    """Hidden-gem and distinct-publisher counts for every threshold cell.

    Each cell's test is a conditional count, so the whole grid is two
    aggregations: per publisher (map-side combined, so a large publisher
    is reduced early) and then over the per-publisher counts.
    """
    cells = [
        (float(r), int(m), int(v))
        for r in grid["min_rating"] for m in grid["max_reviews"] for v in grid["min_votes"]
    ]
    per_pub = master.groupBy("publisher").agg(
        *[F.count_if(gem_filter(r, m, v)).alias(f"_c{i}") for i, (r, m, v) in enumerate(cells)]
    )
    named = F.col("publisher").isNotNull()
    totals = per_pub.agg(
        *[F.sum(f"_c{i}").cast("bigint").alias(f"_g{i}") for i in range(len(cells))],
        *[F.count_if(named & (F.col(f"_c{i}") > 0)).alias(f"_p{i}") for i in range(len(cells))],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(r).alias("min_rating"),
                F.lit(m).cast("bigint").alias("max_reviews"),
                F.lit(v).cast("bigint").alias("min_votes"),
                F.coalesce(F.col(f"_g{i}"), F.lit(0).cast("bigint")).alias("gem_count"),
                F.col(f"_p{i}").cast("bigint").alias("publisher_count"),
            )
            for i, (r, m, v) in enumerate(cells)
        ]
    )
    return totals.select(F.inline(rows))
