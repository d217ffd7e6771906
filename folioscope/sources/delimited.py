"""Delimited text files: the reader with the source files' bad-line and
missing-value rules, and the CSV hand-off writer.

Reader rules:

* The header is read first and the schema is built from it (names
  stripped), plus one overflow column. A line with more fields than the
  header fills the overflow column and is skipped - whichever columns a
  query selects, since the filter always reads it. A line with fewer
  fields is kept and padded with nulls.
* Quotes are doubled inside quoted fields.
* An empty field or one of ``settings.MISSING_TOKENS`` is null; every other
  value is kept as typed, outer white space included.
* Legacy exports are ``;``-separated ISO-8859-1.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from folioscope import settings
from folioscope.sources.records import read_records

_OVERFLOW = "_surplus_field"
PLACE = "_place"
# Stands for a quoted empty field while reading, so that it can be told
# apart from an unquoted empty field (null).
_EMPTY_MARK = "\u0001"


def _csv_options(sep: str, encoding: str, multiline: bool) -> dict:
    return {
        "sep": sep,
        "encoding": encoding,
        "quote": '"',
        "escape": '"',
        "multiLine": str(multiline).lower(),
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def read_header(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8",
                multiline: bool = False) -> list[str]:
    """Column names from the header line, outer white space removed."""
    first = spark.read.options(header="false", **_csv_options(sep, encoding, multiline)).csv(path).first()
    if first is None:
        raise ValueError(f"no header line in {path}")
    return [(v or "").strip() for v in first]


def scan_delimited(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8",
                   rename: dict | None = None, types: dict | None = None,
                   tokens=settings.MISSING_TOKENS, multiline: bool = False, place: str | None = None) -> DataFrame:
    """Read a headered delimited file (or folder) with the rules above.

    ``rename`` maps header names to column names; ``types`` maps column
    names to Spark types applied with ``try_cast`` after the null rules.
    ``multiline`` allows quoted line breaks; such files are read by several
    tasks too. With it, ``place`` names a column for each record's file and
    place in the file.
    """
    names = read_header(spark, path, sep, encoding, multiline)
    schema = StructType([StructField(n, StringType(), True) for n in names + [_OVERFLOW]])
    options = {"mode": "PERMISSIVE", **_csv_options(sep, encoding, multiline)}
    if multiline:
        fields = F.from_csv("record", ", ".join(f"f{i} string" for i in range(len(schema))), options)
        rows = read_records(spark, path, sep, encoding).where("at > 0").select(F.struct("file", "at").alias(PLACE), fields.alias("f"))
        raw = rows.select(PLACE, *(F.col(f"f.f{i}").alias(f.name) for i, f in enumerate(schema)))
    else:
        raw = spark.read.schema(schema).options(header="true", **options).csv(path)
    rename = rename or {}
    types = types or {}
    cols = [F.col(PLACE).alias(place)] if place else []
    for n in names:
        c = F.when(~F.col(f"`{n}`").isin(*tokens), F.col(f"`{n}`"))
        out = rename.get(n, n)
        cols.append((c.try_cast(types[out]) if out in types else c).alias(out))
    return raw.where(F.col(_OVERFLOW).isNull()).select(*cols)


def write_csv(df: DataFrame, path: str, sep: str = ",", encoding: str = "UTF-8") -> None:
    """Replace ``path`` with a headered CSV folder: quotes doubled, outer
    white space kept, null as an empty field, an empty string as ``""``,
    booleans as true/false."""
    (
        df.write.mode("overwrite")
        .options(header="true", nullValue="", emptyValue='""', **_csv_options(sep, encoding, False))
        .csv(path)
    )


def filled_fields(spark: SparkSession, path: str) -> DataFrame:
    """What a folder written by ``write_csv`` holds: ``position``, ``column_name``,
    ``row_count`` and ``filled_count``, the rows whose field isn't empty."""
    names = read_header(spark, path, multiline=True)
    schema = StructType([StructField(str(i), StringType()) for i in range(len(names))])
    rows = spark.read.schema(schema).options(header="true", enforceSchema="true", **_csv_options(",", "UTF-8", True)).csv(path)
    columns = [
        F.struct(F.lit(i + 1).cast("bigint").alias("position"), F.lit(n).alias("column_name"),
                 F.count("*").alias("row_count"), F.count_if(F.col(f"`{i}`") != "").alias("filled_count"))
        for i, n in enumerate(names)
    ]
    return rows.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def read_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
             encoding: str = "UTF-8") -> DataFrame:
    """Read a folder written by ``write_csv`` back with its typed schema."""
    df = (
        spark.read.schema(schema)
        .options(header="true", nullValue="", emptyValue=_EMPTY_MARK, mode="FAILFAST",
                 **_csv_options(sep, encoding, True))
        .csv(path)
    )
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in schema.fields
        ]
    )
