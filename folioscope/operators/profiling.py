"""Profiling and data-quality views of the raw inputs.

Each function takes a mapping ``{table_name: DataFrame}`` (or one table)
and returns a DataFrame; nothing is printed or collected.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from folioscope import settings
from folioscope.functions import num
from folioscope.operators.quantiles import exact_quantiles


def _union_all(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_inputs(tables: dict) -> DataFrame:
    """Per table and column: type, row count, null count and exact distinct count.

    Columns are counted one by one, so a task holds the distinct values of one
    column of its rows, not of all."""
    return _union_all([
        df.agg(F.count("*").alias("row_count"), F.count(f.name).alias("filled"), F.count_distinct(f.name).alias("distinct_count")).select(
            F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            "row_count", (F.col("row_count") - F.col("filled")).alias("null_count"), "distinct_count")
        for name, df in tables.items() for f in df.schema.fields
    ])


def _as_text(f) -> "F.Column":
    """A value's text form for hashing; timestamps as exact microseconds."""
    if isinstance(f.dataType, TimestampType):
        return F.unix_micros(F.col(f.name)).cast("string")
    return F.col(f.name).cast("string")


def approx_distinct_counts(tables: dict, rsd: float = 0.01) -> DataFrame:
    """Per table and column: HyperLogLog++ estimate of distinct non-null values.

    Each table is turned into (column_name, value) pairs inside the scan
    stage and aggregated per column, so one sketch buffer serves every
    column and only the sketches are shuffled.
    """
    frames = []
    for name, df in tables.items():
        fields = df.schema.fields
        pairs = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(f.name).alias("column_name"), _as_text(f).alias("v")) for f in fields])
            ).alias("_p")
        ).select("_p.*")
        est = pairs.groupBy("column_name").agg(F.approx_count_distinct("v", rsd).alias("approx_distinct"))
        names = df.sparkSession.createDataFrame([(f.name,) for f in fields], "column_name string")
        frames.append(
            names.join(est, "column_name", "left").select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("double").alias("approx_distinct"),
            )
        )
    return _union_all(frames)


def profile_shape(tables: dict) -> DataFrame:
    """Per table: row count, column count and 'name:type' column list."""
    frames = []
    for name, df in tables.items():
        cols = ", ".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(df.columns)).cast("bigint").alias("column_count"),
                F.lit(cols).alias("columns"),
            )
        )
    return _union_all(frames)


def preview(df: DataFrame, order: str, n: int = 3) -> DataFrame:
    """The first n rows in source order, unmodified."""
    return df.orderBy(order).limit(n)


def null_counts(tables: dict, tokens=settings.MISSING_TOKENS) -> DataFrame:
    """Per table and column with any: values that are null or, in text
    columns, empty or a missing-value token; with the share of rows."""
    frames = []
    for name, df in tables.items():
        fields = df.schema.fields

        def missing(f):
            c = F.col(f.name)
            if isinstance(f.dataType, StringType):
                return c.isNull() | (c == "") | c.isin(*tokens)
            return c.isNull()

        wide = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(missing(f)).alias(f"_m{i}") for i, f in enumerate(fields)],
        )
        rows = F.array(
            *[
                F.struct(
                    F.lit(name).alias("table_name"),
                    F.lit(f.name).alias("column_name"),
                    F.col(f"_m{i}").alias("missing_count"),
                    F.try_divide(F.col(f"_m{i}") * 100.0, F.col("_rows")).alias("missing_percent"),
                )
                for i, f in enumerate(fields)
            ]
        )
        frames.append(wide.select(F.inline(rows)).where(F.col("missing_count") > 0))
    return _union_all(frames)


def describe_long(long_df: DataFrame, groups=("source", "column_name"), value: str = "value") -> DataFrame:
    """count, mean, sample stddev, min, exact interpolated quartiles and max
    per group of a long ``(groups..., value double)`` table."""
    groups = list(groups)
    base = long_df.where(F.col(value).isNotNull()).groupBy(*groups).agg(
        F.count(value).alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    qs = exact_quantiles(long_df, groups, value, (0.25, 0.5, 0.75))
    return base.join(qs, groups, "left").select(
        *groups, "count", "mean", "stddev", "min",
        F.col("q25").alias("p25"), F.col("q50").alias("p50"), F.col("q75").alias("p75"), "max",
    )


def describe_numeric(catalog: DataFrame, profiles: DataFrame, community: DataFrame) -> DataFrame:
    """Summary statistics of the inspected numeric columns; every described
    column gets a row, with null statistics when it has no values."""
    def long(df, source, cols):
        return df.select(
            F.explode(
                F.array(
                    *[F.struct(F.lit(source).alias("source"), F.lit(name).alias("column_name"),
                               expr.cast("double").alias("value")) for name, expr in cols]
                )
            ).alias("_r")
        ).select("_r.*")

    catalog_cols = [(c, num(c)) for c in ("average_rating", "num_pages", "ratings_count", "text_reviews_count")]
    community_cols = [(c, F.col(c)) for c in (
        "bc_rating_avg", "bc_rating_count", "bc_rating_stddev", "bc_rating_median", "bc_rating_normalized")]
    long_df = (
        long(catalog, "catalog", catalog_cols)
        .unionByName(long(profiles, "profiles", [("age", num("age"))]))
        .unionByName(long(community, "community", community_cols))
    )
    spark = catalog.sparkSession
    described = [("catalog", c) for c, _ in catalog_cols] + [("profiles", "age")] + [
        ("community", c) for c, _ in community_cols]
    names = spark.createDataFrame(described, "source string, column_name string")
    stats = describe_long(long_df)
    return names.join(stats, ["source", "column_name"], "left").select(
        "source", "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean", "stddev", "min", "p25", "p50", "p75", "max",
    )


def value_histogram(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-null value."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rating value counts over all ratings and over explicit ones (> 0)."""
    all_counts = value_histogram(ratings, "rating")
    return all_counts.select(F.lit("all").alias("kind"), "rating", "row_count").unionByName(
        all_counts.where(F.col("rating") > 0).select(F.lit("explicit").alias("kind"), "rating", "row_count")
    )
