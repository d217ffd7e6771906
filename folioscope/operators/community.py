"""Community ratings: explicit ratings, per-ISBN statistics, reader
profiles, demographic segments and the related audits.

An explicit rating is a rating above 0 whose ISBN normalizes (see
``clean_isbn``). Every such row counts, including re-sent repeats and
repeated ratings by one reader; ISBN-10 and ISBN-13 forms stay apart.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope import settings
from folioscope.functions import age_group, clean_isbn, extract_country, null_outside, uk_country_flag
from folioscope.operators.rating_stats import rating_histogram, stats_from_histogram

COMMUNITY_COLUMNS = (
    "isbn", "bc_rating_avg", "bc_rating_count", "bc_rating_stddev", "bc_rating_median",
    "bc_rating_normalized",
)


def explicit_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings above 0 with a valid ISBN, plus ``isbn_clean``."""
    return ratings.where(F.col("rating") > 0).withColumn("isbn_clean", clean_isbn("isbn")).where(
        F.col("isbn_clean").isNotNull()
    )


def isbn_histogram(ratings: DataFrame, key: str = "isbn") -> DataFrame:
    """Explicit-rating histogram per cleaned ISBN: ``(isbn, rating, cnt)``."""
    e = explicit_ratings(ratings).select(F.col("isbn_clean").alias(key), "rating")
    return rating_histogram(e, [key])


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per cleaned ISBN with at least one explicit rating: mean, count, sample
    stddev, exact median, min and max, before any vote minimum."""
    s = stats_from_histogram(isbn_histogram(ratings), ["isbn"])
    return s.select(
        "isbn",
        F.col("mean").alias("rating_avg"),
        F.col("n").alias("rating_count"),
        F.col("stddev").alias("rating_stddev"),
        F.col("median").alias("rating_median"),
        F.col("min").alias("rating_min"),
        F.col("max").alias("rating_max"),
    )


def community_from_histogram(hist: DataFrame, key: str = "isbn",
                             min_votes: int = settings.MIN_COMMUNITY_VOTES) -> DataFrame:
    """Community statistics from a rating histogram, keeping keys with at
    least ``min_votes`` ratings; ``bc_rating_normalized`` is the mean on the
    catalog's 0-5 scale."""
    s = stats_from_histogram(hist, [key]).where(F.col("n") >= min_votes)
    return s.select(
        key,
        F.col("mean").alias("bc_rating_avg"),
        F.col("n").alias("bc_rating_count"),
        F.col("stddev").alias("bc_rating_stddev"),
        F.col("median").alias("bc_rating_median"),
        (F.col("mean") / settings.COMMUNITY_SCALE_DIVISOR).alias("bc_rating_normalized"),
    )


def community_ratings(ratings: DataFrame, min_votes: int = settings.MIN_COMMUNITY_VOTES) -> DataFrame:
    """The ``community_ratings`` stage table: one row per cleaned ISBN with at
    least ``min_votes`` explicit ratings."""
    return community_from_histogram(isbn_histogram(ratings), "isbn", min_votes)


def rating_rejects(ratings: DataFrame) -> DataFrame:
    """Quarantine: rating rows that are not explicit ratings with a valid ISBN."""
    reason = F.when(F.coalesce(F.col("rating") <= 0, F.lit(True)), F.lit("not_explicit")).when(
        clean_isbn("isbn").isNull(), F.lit("bad_isbn")
    )
    return (
        ratings.select("user_id", "isbn", "rating", "received_at", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def clean_reader_profiles(profiles: DataFrame) -> DataFrame:
    """The ``users`` stage table: cleaned age, age group, country and UK flag
    per profile row (repeated ids stay repeated)."""
    age = null_outside("age", *settings.AGE_RANGE)
    country = extract_country("location")
    return profiles.select(
        "user_id",
        "location",
        age.alias("age"),
        age_group(age).alias("age_group"),
        country.alias("country"),
        uk_country_flag(country).alias("is_uk"),
    )


def enrich_ratings(ratings: DataFrame, users: DataFrame, explicit: DataFrame | None = None) -> DataFrame:
    """Explicit ratings with their reader's age group, country and UK flag.

    A left equi-join on user_id: unknown or null readers keep one row with
    null attributes, a reader listed twice yields two rows. The planner
    broadcasts the profile side only while its measured size is under the
    broadcast threshold, and adaptive execution splits a skewed reader's
    partition otherwise.
    """
    e = explicit if explicit is not None else explicit_ratings(ratings)
    left = e.select("user_id", "isbn", "rating", "isbn_clean")
    right = users.select("user_id", "age_group", "country", "is_uk")
    return left.join(right, "user_id", "left").select(
        "user_id", "isbn", "rating", "isbn_clean", "age_group", "country", "is_uk"
    )


def demographic_ratings(enriched: DataFrame, min_votes: int = settings.MIN_SEGMENT_VOTES) -> DataFrame:
    """Mean rating and votes per (ISBN, age group) with at least ``min_votes``
    rows; ratings of readers without a profile drop out."""
    return (
        enriched.where(F.col("age_group").isNotNull())
        .groupBy(F.col("isbn_clean").alias("isbn"), "age_group")
        .agg(F.avg("rating").alias("rating_avg"), F.count(F.lit(1)).alias("rating_count"))
        .where(F.col("rating_count") >= min_votes)
    )


def clean_exchange_books(exchange: DataFrame) -> DataFrame:
    """Exchange listings whose ISBN normalizes, with the normalized ISBN."""
    return exchange.select(
        clean_isbn("isbn").alias("isbn"),
        F.col("isbn").alias("raw_isbn"),
        "book_title",
        "book_author",
        "year_of_publication",
        "publisher",
    ).where(F.col("isbn").isNotNull())


def exchange_isbn_counts(exchange: DataFrame) -> DataFrame:
    """Exchange rows kept and dropped on ISBN, as (metric, value) rows."""
    valid = clean_isbn("isbn").isNotNull()
    wide = exchange.agg(
        F.count(F.lit(1)).alias("exchange_rows"),
        F.count_if(valid).alias("exchange_valid_isbn"),
    ).withColumn("exchange_dropped", F.col("exchange_rows") - F.col("exchange_valid_isbn"))
    return wide.unpivot([], ["exchange_rows", "exchange_valid_isbn", "exchange_dropped"], "metric", "value")


def reader_counts(users: DataFrame) -> DataFrame:
    """Profiles and UK readers among them, as (metric, value) rows."""
    wide = users.agg(F.count(F.lit(1)).alias("profile_rows"), F.count_if("is_uk").alias("uk_profiles"))
    return wide.unpivot([], ["profile_rows", "uk_profiles"], "metric", "value")


def feedback_split(ratings: DataFrame) -> DataFrame:
    """Explicit (> 0), implicit (= 0) and other (null or negative) rating counts."""
    r = F.col("rating")
    return ratings.agg(
        F.count_if(r > 0).alias("explicit_count"),
        F.count_if(r == 0).alias("implicit_count"),
        F.count_if(r.isNull() | (r < 0)).alias("other_count"),
        F.count(F.lit(1)).alias("total_count"),
    )


COMMUNITY_AUDIT_METRICS = (
    "exchange_rows", "exchange_valid_isbn", "exchange_dropped", "rating_rows",
    "explicit_ratings", "ratings_removed", "explicit_valid_isbn", "rated_isbns",
    "rated_isbns_min10", "profile_rows", "uk_profiles",
)


def community_audit(exchange: DataFrame, ratings: DataFrame, profiles: DataFrame,
                    min_votes: int = settings.MIN_COMMUNITY_VOTES, histogram: DataFrame | None = None) -> DataFrame:
    """Counts of the community cleaning as (metric, value) rows; ``histogram``
    is an already computed ``isbn_histogram`` of the same ratings."""
    r = F.col("rating")
    rating_counts = ratings.agg(
        F.count(F.lit(1)).alias("rating_rows"),
        F.count_if(r > 0).alias("explicit_ratings"),
        F.count_if((r > 0) & clean_isbn("isbn").isNotNull()).alias("explicit_valid_isbn"),
    ).withColumn("ratings_removed", F.col("rating_rows") - F.col("explicit_ratings"))
    hist = histogram if histogram is not None else isbn_histogram(ratings)
    per_isbn = hist.groupBy("isbn").agg(F.sum("cnt").alias("n"))
    isbn_counts = per_isbn.agg(
        F.count(F.lit(1)).alias("rated_isbns"),
        F.count_if(F.col("n") >= min_votes).alias("rated_isbns_min10"),
    )

    def long(df: DataFrame) -> DataFrame:
        cols = df.columns
        return df.select([F.col(c).cast("bigint") for c in cols]).unpivot([], cols, "metric", "value")

    return (
        exchange_isbn_counts(exchange)
        .unionByName(long(rating_counts))
        .unionByName(long(isbn_counts))
        .unionByName(reader_counts(clean_reader_profiles(profiles)))
    )


def reader_activity(ratings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per reader: explicit ratings, distinct ISBNs, mean rating and whether a
    profile exists. Aggregated before the join, so a heavy rater is one row
    by the time it meets the profile side."""
    e = explicit_ratings(ratings).where(F.col("user_id").isNotNull())
    per_user = e.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.count_distinct("isbn_clean").alias("distinct_isbns"),
        F.avg("rating").alias("avg_rating"),
    )
    known = profiles.where(F.col("user_id").isNotNull()).select("user_id").distinct().withColumn(
        "has_profile", F.lit(True)
    )
    return per_user.join(known, "user_id", "left").select(
        "user_id", "rating_count", "distinct_isbns", "avg_rating",
        F.coalesce(F.col("has_profile"), F.lit(False)).alias("has_profile"),
    )


def age_rating_correlation(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """How readers' age goes with their ratings, per country and, with a null
    country, over all. Only ratings of readers with a profile count; without two
    different ages and ratings there is no correlation."""
    rows = explicit_ratings(ratings).select("user_id", F.col("rating").cast("double").alias("rating")).join(
        users.select("user_id", "country", "age"), "user_id")
    rows = rows.withColumn("aged_rating", F.when(F.col("age").isNotNull(), F.col("rating")))
    x, y = F.col("age"), F.col("aged_rating")
    n = F.count(x)
    spread = F.sqrt((n * F.sum(x * x) - F.sum(x) * F.sum(x)) * (n * F.sum(y * y) - F.sum(y) * F.sum(y)))
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.when(varies, F.try_divide(n * F.sum(x * y) - F.sum(x) * F.sum(y), spread))
    measures = [F.count_distinct("user_id").alias("reader_count"), F.count("*").alias("rating_count"),
                F.avg("rating").alias("avg_rating"), n.alias("aged_count"),
                F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)).alias("r"), varies.alias("varies")]
    both = rows.groupBy("country").agg(*measures).unionByName(
        rows.agg(*measures).withColumn("country", F.lit(None).cast("string")))
    return both.select("country", "reader_count", "rating_count", "avg_rating", "aged_count",
                       F.when(F.col("varies"), F.col("r")).alias("age_correlation"))


def uk_reader_book_ratings(enriched: DataFrame) -> DataFrame:
    """Per cleaned ISBN: count and mean of ratings by UK readers against all
    other readers (unknown readers included with the others)."""
    uk = F.coalesce(F.col("is_uk"), F.lit(False))
    return enriched.groupBy(F.col("isbn_clean").alias("isbn")).agg(
        F.count_if(uk).alias("uk_count"),
        F.avg(F.when(uk, F.col("rating"))).alias("uk_avg"),
        F.count_if(~uk).alias("other_count"),
        F.avg(F.when(~uk, F.col("rating"))).alias("other_avg"),
    )
