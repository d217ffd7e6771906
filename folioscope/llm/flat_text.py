"""Text columns as flat numpy arrays, for operators that work in Arrow batches.

Rows are handled in blocks of bounded total length, so memory does not depend
on how many rows a batch holds; only a single very long text can exceed the
bound. Hashes of any slice of a block come from one prefix sum:
``H(a, b) = sum(value[i] * BASE**(i - a) for a <= i < b)`` modulo 2**64.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

BLOCK_BYTES, TABLE_BYTES, LONG_WORD = 1 << 20, 48 << 20, 128
BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string column and each row's offsets; null
    is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)), offsets


def row_blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES):
    """Row ranges ``(first, end)`` whose texts together stay within ``limit``,
    or that hold one longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end
        first = end


def squeezed(rows: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` with their texts compressed one by one, for shuffles that would
    otherwise move them whole. Null stays null."""
    names, at = rows.columns, rows.columns.index(text)
    schema = StructType([StructField(f.name, BinaryType() if f.name == text else f.dataType) for f in rows.schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            data, offsets = text_bytes(batch.column(at))
            valid = batch.column(at).is_valid().to_pylist()
            packed = [pack(data[a:b]) if v else None for a, b, v in zip(offsets[:-1], offsets[1:], valid)]
            columns = batch.columns
            columns[at] = pa.array(packed, pa.binary())
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(run, schema)


def expanded(column) -> pa.Array:
    """The texts of a squeezed column."""
    unpack = zstandard.ZstdDecompressor().decompress
    return pa.array([None if x is None else unpack(x) for x in column.to_pylist()], pa.large_binary()).cast(pa.large_string())


def unsqueezed(rows: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` of ``squeezed`` with their texts as they were."""
    names, at = rows.columns, rows.columns.index(text)
    schema = StructType([StructField(f.name, StringType() if f.name == text else f.dataType) for f in rows.schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            columns[at] = expanded(columns[at]).cast(pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(run, schema)


def join_by_text(texts: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """``texts`` with the columns of ``found`` for the same ``doc_id`` and
    ``copy``. Ids may be null."""
    found = found.withColumnsRenamed({"doc_id": "_doc_id", "copy": "_copy"})
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("copy") == F.col("_copy"))
    return texts.join(found, same, how).drop("_doc_id", "_copy")


def without_texts(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the texts that ``found`` has by ``doc_id`` and ``copy``.
    Other texts of the same id stay."""
    found = found.select(F.col("doc_id").alias("_doc_id"), F.col("copy").alias("_copy")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_copy"))
    return docs.join(found, same, "left_anti")


def group_tables(batches: Iterator[pa.RecordBatch], key: str, row_bytes: int) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``key``. Groups come
    together until their rows, at ``row_bytes`` each, reach ``TABLE_BYTES``."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows * row_bytes > TABLE_BYTES:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table.column(key).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut).combine_chunks()
                held = table.slice(cut).to_batches()
            rows = len(keys) - cut
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE), np.full(size, _INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class SliceHashes:
    """Hashes of slices of one array of unsigned 64-bit values."""

    def __init__(self, values: np.ndarray):
        self._up, self._down = _powers(1 << max(12, int(len(values)).bit_length()))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._up[:len(values)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))


def word_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of words, given as slices of bytes or code points. Long words of some
    regular patterns would have equal slice hashes, so long ones are digested."""
    hashes = SliceHashes(mix(values.astype(np.uint64) + np.uint64(1))).of(start, end)
    for i in np.flatnonzero(end - start > LONG_WORD):
        digest = hashlib.blake2b(values[start[i]:end[i]].astype("<u4").tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i] + lengths[i] - 1`` of all i, in
    one array."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
