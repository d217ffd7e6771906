"""Keyed tables that are updated in place and never half written.

Parquet has no row-level update, so a table is cut into buckets by a hash of its
keys, and an update rewrites only the buckets that hold its keys. New bucket files
go to a folder of their own. Then one small file is added that lists the current
files of every bucket; readers take the newest list. A job that stops before that
leaves the table as it was, and the next run repeats the update.

A bucket that outgrows ``rows_per_bucket`` is split: bucket ``(bits, value)`` holds
the keys whose hash ends in these ``bits``, and its parts use more of them. So
buckets stay small enough to rewrite however large the table grows.

Lists also name the batches merged so far, so a batch that comes again is known.
One job at a time may update a table.
"""

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folioscope.sources.workspace import materialize

ROWS_PER_BUCKET = 1_000_000
LISTS = "labels array<string>, buckets array<struct<bits:int,value:bigint,path:string,n_rows:bigint,version:bigint>>, version bigint"


def read_keyed(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty table with ``schema`` if none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class Bucket:
    """The rows whose key hash ends in the ``bits`` of ``value``, in the folder
    ``path`` (none if empty) since ``version``."""

    bits: int
    value: int
    path: str | None = None
    n_rows: int = 0
    version: int = 0


@dataclass(frozen=True)
class Version:
    number: int = 0
    labels: tuple[str, ...] = ()
    buckets: tuple[Bucket, ...] = (Bucket(0, 0),)


class KeyedTable:
    """One row for each value of ``keys``, which are never null."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: list[str], rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark, self.root, self.schema, self.keys = spark, root.rstrip("/"), schema, keys
        self.rows_per_bucket = rows_per_bucket

    def current(self) -> Version:
        lists = read_keyed(self.spark, f"{self.root}/versions", LISTS)
        newest = lists.agg(F.max("version")).first()[0]
        if newest is None:
            return Version()
        found = lists.where(F.col("version") == newest).first()
        return Version(newest, tuple(found.labels), tuple(Bucket(*b) for b in found.buckets))

    def rows(self, since: int = 0) -> DataFrame:
        """The table, or only the buckets written after version ``since``."""
        return self._read([b for b in self.current().buckets if b.version > since])

    def matching(self, found: DataFrame) -> DataFrame:
        """The rows whose keys ``found`` has, from their buckets only."""
        version = self.current()
        held = {self._bucket_of(version, slot) for slot in self._counts(version, found)}
        return self._read(held).join(found.select(*self.keys).distinct(), self.keys, "left_semi")

    def upsert(self, updates: DataFrame, label: str | None = None, deletes: DataFrame | None = None) -> None:
        """Replaces or adds the rows of ``updates``, one for each key, and removes
        the keys of ``deletes``. ``label`` names the batch."""
        version = self.current()
        updates = materialize(updates.select(*self.schema.names), "upsert")
        gone = updates.select(*self.keys)
        if deletes is not None:
            gone = gone.unionByName(materialize(deletes.select(*self.keys).distinct(), "deletes")).distinct()
        self._write(version, updates, gone, label)

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Makes ``rows``, one for each key, the whole table."""
        before = self.current()
        rows = materialize(rows.select(*self.schema.names), "replace")
        self._write(Version(before.number, before.labels), rows, rows.select(*self.keys), label)

    def _read(self, buckets) -> DataFrame:
        paths = [b.path for b in buckets if b.path]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _slot(self, version: Version) -> Column:
        """Which of ``2 ** deepest`` parts a row is in; a bucket has one or more."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(1 << max(b.bits for b in version.buckets)))

    def _counts(self, version: Version, rows: DataFrame) -> dict[int, int]:
        return dict(map(tuple, rows.groupBy(self._slot(version)).count().collect()))

    @staticmethod
    def _bucket_of(version: Version, slot: int) -> Bucket:
        by_place = {(b.bits, b.value): b for b in version.buckets}
        return next(by_place[bits, slot % (1 << bits)] for bits in sorted({b.bits for b in version.buckets})
                    if (bits, slot % (1 << bits)) in by_place)

    def _write(self, version: Version, updates: DataFrame, gone: DataFrame, label: str | None) -> None:
        incoming: dict[Bucket, int] = {}
        for slot, n in self._counts(version, gone).items():
            bucket = self._bucket_of(version, slot)
            incoming[bucket] = incoming.get(bucket, 0) + n
        written = self._write_buckets(version, updates, gone, incoming) if incoming else []
        kept = [b for b in version.buckets if b not in incoming]
        labels = version.labels if label is None else (*version.labels, label)
        self._switch(Version(version.number + 1, labels, tuple(kept + written)))

    def _write_buckets(self, version: Version, updates: DataFrame, gone: DataFrame, incoming: dict[Bucket, int]) -> list[Bucket]:
        """Writes the buckets that change, split where they may outgrow the limit."""
        bits = {b: b.bits + max(0, ((b.n_rows + n - 1) // self.rows_per_bucket).bit_length()) for b, n in incoming.items()}
        deepest = max(b.bits for b in version.buckets)
        slots = [(slot, bits[b]) for b in incoming for slot in range(b.value, 1 << deepest, 1 << b.bits)]
        rows = self._read(incoming).join(gone, self.keys, "left_anti").unionByName(updates)
        rows = rows.withColumn("_slot", self._slot(version)).join(self.spark.createDataFrame(slots, "_slot long, _bits int"), "_slot")
        value = F.pmod(F.xxhash64(*self.keys), F.expr("shiftleft(1L, _bits)"))
        folder = f"{self.root}/data/{uuid.uuid4().hex[:12]}"
        rows = rows.withColumn("_bucket", F.concat_ws("-", "_bits", value)).drop("_slot", "_bits")
        rows.repartition("_bucket").write.partitionBy("_bucket").parquet(folder)
        stored = self.spark.read.schema("_bucket string").parquet(folder).groupBy("_bucket").count().collect()
        counts = {name: n for name, n in stored}
        return [Bucket(bits[b], v, f"{folder}/_bucket={bits[b]}-{v}" if f"{bits[b]}-{v}" in counts else None,
                       counts.get(f"{bits[b]}-{v}", 0), version.number + 1)
                for b in incoming for v in range(b.value, 1 << bits[b], 1 << b.bits)]

    def _switch(self, version: Version) -> None:
        """Makes a version current by adding its one file."""
        buckets = [(b.bits, b.value, b.path, b.n_rows, b.version) for b in version.buckets]
        line = self.spark.createDataFrame([(list(version.labels), buckets, version.number)], LISTS)
        line.drop("version").coalesce(1).write.mode("append").parquet(f"{self.root}/versions/version={version.number}")
