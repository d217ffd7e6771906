"""Shards that lie close together in several metadata dimensions.

Each dimension is quantised to the same number of bits: numbers by cut points
that split the rows evenly, text by a hash. The cells are walked along a
Hilbert curve, on which neighbours are near in every dimension, and runs of
equal row counts are cut from that order. A reader that filters on any of the
dimensions then finds most shards ruled out by their minimum and maximum.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.operators.ranking import global_rank

BITS = 8


def curve_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of points with ``bits`` bits in each
    column, by Skilling's transformation: undo the rotations from the highest
    bit down, Gray-code, then weave the columns' bits together."""
    x = cells.astype(np.int64).copy()
    n = x.shape[1]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(n):
            flip = (x[:, i] >> bit) & 1 == 1
            swapped = np.where(flip, 0, (x[:, 0] ^ x[:, i]) & low)
            x[:, 0] ^= np.where(flip, low, swapped)
            x[:, i] ^= swapped
    for i in range(1, n):
        x[:, i] ^= x[:, i - 1]
    turn = np.zeros(len(x), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[:, n - 1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn[:, None]
    index = np.zeros(len(x), np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            index = index << 1 | (x[:, i] >> bit) & 1
    return index


def cut_points(rows: DataFrame, name: str, bits: int) -> list[float]:
    """At most ``2**bits - 1`` numbers that split a column's values evenly."""
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    return sorted(set(rows.approxQuantile(name, shares, 0.25 / (1 << bits))))


def hilbert_shards(rows: DataFrame, dimensions: list[str], ties: list[str], shards: int, bits: int = BITS) -> DataFrame:
    """Adds ``curve`` (the place along the curve), ``shard`` (from 0) and
    ``slot`` (from 0 within the shard). Shards differ by one row at most.

    ``ties`` order rows of one cell. Rows equal in all of them keep separate
    slots in any order; fewer rows than shards leave some shards empty.
    """
    if len(dimensions) * bits > 62:
        raise ValueError("the curve index must fit 62 bits")
    kinds, names = dict(rows.dtypes), rows.columns
    cuts = {d: cut_points(rows, d, bits) for d in dimensions if kinds[d] != "string"}
    cells = [F.coalesce((F.crc32(d) % (1 << bits) if kinds[d] == "string" else F.col(d)).cast("double"), F.lit(float("-inf")))
             for d in dimensions]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(len(names)).flatten().to_numpy().reshape(-1, len(dimensions))
            cell = [np.searchsorted(cuts[d], x) if d in cuts else np.maximum(x, 0) for d, x in zip(dimensions, points.T)]
            index = curve_index(np.stack(cell, 1).astype(np.int64), bits)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(index)], [*names, "curve"])

    schema = rows.select("*", F.lit(0).cast("bigint").alias("curve")).schema
    cells = rows.select("*", F.array(*cells).alias("cells"))
    ranked = global_rank(cells.mapInArrow(walk, schema), [F.col("curve"), *map(F.col, ties)], "place")
    total = max(ranked.count(), 1)
    # shard s begins at the least place p, from 0, with p * shards >= s * total
    return ranked.withColumn("shard", F.expr(f"int((place - 1) * {shards} div {total})")).withColumn(
        "slot", F.expr(f"place - 1 - (shard * {total}L + {shards - 1}) div {shards}")
    ).drop("place")


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Shards of documents near in language, source and size. ``size`` is the
    text's UTF-8 bytes (null: none) and 16 for the row; ``law`` says that row
    counts are what is equal."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), "lang", "source")
    placed = hilbert_shards(rows, ["size", "lang", "source"], ["text_crc32", "doc_id"], shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")
