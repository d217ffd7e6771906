"""Raw input tables and their declared schemas.

The raw tables keep values as the source files deliver them: every column
is text except ids, the integer rating and the two timestamps. Reading with
a declared schema (never inference) keeps ISBN leading zeros and stops type
drift between runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType


def _strings(*names):
    return [StructField(n, StringType(), True) for n in names]


CATALOG_SCHEMA = StructType(
    [StructField("book_id", LongType(), True)]
    + _strings(
        "title", "authors", "average_rating", "isbn", "isbn13", "language_code", "num_pages",
        "ratings_count", "text_reviews_count", "publication_date", "publisher",
    )
)

EXCHANGE_SCHEMA = StructType(
    _strings(
        "isbn", "book_title", "book_author", "year_of_publication", "publisher",
        "image_url_s", "image_url_m", "image_url_l",
    )
)

PROFILES_SCHEMA = StructType(
    [StructField("user_id", LongType(), True)] + _strings("location", "age")
)

RATINGS_SCHEMA = StructType(
    [
        StructField("user_id", LongType(), True),
        StructField("isbn", StringType(), True),
        StructField("rating", LongType(), True),
        StructField("rated_at", TimestampType(), True),
        StructField("received_at", TimestampType(), True),
    ]
)

#: Where an imported catalog line stood in its delivery; absent from other tables.
FILE_ORDER = StructField("file_order", StructType([StructField("file", StringType()), StructField("at", LongType())]))

RAW_SCHEMAS = {
    "catalog_books": CATALOG_SCHEMA,
    "exchange_books": EXCHANGE_SCHEMA,
    "reader_profiles": PROFILES_SCHEMA,
    "reader_ratings": RATINGS_SCHEMA,
}

RAW_TABLES = tuple(RAW_SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw input table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog, with ``file_order`` if it was imported from delivered files."""
    path = table_path(data_dir, "catalog_books")
    if FILE_ORDER.name in spark.read.parquet(path).columns:
        return spark.read.schema(StructType([*CATALOG_SCHEMA, FILE_ORDER])).parquet(path)
    return read_raw(spark, data_dir, "catalog_books")


def exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "exchange_books")


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "reader_profiles")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "reader_ratings")
