"""Stage tables: write, reload and publish.

Stage tables are Parquet folders under a stage root, one per table name.
Writes replace the previous version; empty tables are written too, with
their schema, so a reader never sees a stale table from an earlier run.
Published tables are versions: each run writes a folder of its own, and a
manifest under the root says which is current.
"""

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.schemas import STAGE_SCHEMAS
from folioscope.sources.delimited import write_csv


class MissingStageTable(FileNotFoundError):
    """A required stage table has not been written."""


def stage_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_stage(df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace the stage table ``name`` under ``root`` and return it read back."""
    path = stage_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_stage(spark: SparkSession, root: str, name: str, required: bool = True, schema=None) -> DataFrame:
    """Reload a stage table with its declared schema.

    A missing optional table is an empty typed table; a missing required
    one raises ``MissingStageTable``.
    """
    schema = schema or STAGE_SCHEMAS[name]
    path = stage_path(root, name)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        if required:
            raise MissingStageTable(f"required stage table {name!r} not found at {path}") from exc
        return spark.createDataFrame([], schema)


def row_counts(spark: SparkSession, root: str, names) -> DataFrame:
    """(table_name, row_count) of written stage tables, counted from the files."""
    frames = [
        spark.read.parquet(stage_path(root, n)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_report(df: DataFrame, root: str, name: str) -> DataFrame:
    """A stage table that is also written as CSV, in ``<name>_csv``, for other
    tools. Returns the stage table read back."""
    written = write_stage(df, root, name)
    write_csv(written, stage_path(root, f"{name}_csv"))
    return written


def publish(spark: SparkSession, root: str, version: str, names) -> DataFrame:
    """Make the tables in the folder ``version`` the current ones of ``root``.

    Appends one file to the root's manifest, so readers see all of them or none,
    and earlier versions stay whole. Returns (output_name, row_count)."""
    manifest = f"{root.rstrip('/')}/manifest"
    row_counts(spark, version, names).select(
        F.col("table_name").alias("output_name"), F.concat(F.lit(f"{version}/"), "table_name").alias("path"),
        "row_count", F.current_timestamp().alias("published_at"),
    ).coalesce(1).write.mode("append").parquet(manifest)
    lines = spark.read.parquet(manifest)
    return lines.where(F.col("path").startswith(f"{version}/")).select("output_name", "row_count")


def current_output(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` as last published under ``root``."""
    lines = spark.read.parquet(f"{root.rstrip('/')}/manifest").where(F.col("output_name") == name)
    path = lines.agg(F.max_by("path", "published_at")).first()[0]
    if path is None:
        raise KeyError(name)
    return spark.read.parquet(path)


def publish_tables(tables: dict, root: str) -> DataFrame:
    """Publish a new version of each table under ``root``, register it for SQL by
    its name and return (table_name, row_count). Empty tables are published too."""
    spark = next(iter(tables.values())).sparkSession
    version = f"{root.rstrip('/')}/versions/{uuid.uuid4().hex[:12]}"
    written = {name: write_stage(df, version, name) for name, df in tables.items()}
    counts = publish(spark, root, version, list(tables))
    for name, df in written.items():
        df.createOrReplaceTempView(name)
    return counts.withColumnRenamed("output_name", "table_name")
