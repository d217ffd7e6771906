"""Packing tokenized documents into training sequences of a fixed capacity.

Only lengths decide how pieces pack, so the plan is made from the number of
pieces of each length: at most ``capacity`` numbers, whatever the size of the
corpus. First Martello and Toth's dominance reduction fixes sets that some best
packing must contain: the longest piece goes with the longest partner that fits
if they fill the sequence, or if no choice of shorter partners could hold more.
What no rule fixes is packed best-fit, longest first. Equal sequences are
planned together, which keeps the plan small too.

Each piece then finds its place by its rank among pieces of the same length.
Ranks come from running counts within partitions and one offset for each
partition and length, so a very common length needs no task of its own.
"""

import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.llm.bpe import tokenizer
from folioscope.llm.flat_text import row_blocks, text_bytes
from folioscope.sources.workspace import ensure_checkpoint_dir

CAPACITY = 2048
END_ID = 0


class Stock:
    """The lengths still to be packed, in order, with their numbers."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {k: v for k, v in counts.items() if v > 0}
        self.lengths = sorted(self.counts)

    def take(self, length: int, n: int) -> None:
        self.counts[length] -= n
        if not self.counts[length]:
            del self.counts[length]
            self.lengths.pop(bisect_left(self.lengths, length))

    def smallest(self, n: int, without: int) -> int | None:
        """The sum of the n shortest pieces, one of length ``without`` set
        aside; None if there are fewer."""
        total = 0
        for length in self.lengths:
            there = min(n, self.counts[length] - (length == without))
            total, n = total + there * length, n - there
            if not n:
                return total
        return None

    def best_pair(self, room: int, without: int) -> int:
        """The largest sum of two pieces within ``room``."""
        best, low, high = 0, 0, bisect_right(self.lengths, room) - 1
        while low <= high:
            a, b = self.lengths[low], self.lengths[high]
            there = self.counts[a] - (a == without) - (a == b) > 0 and self.counts[b] - (b == without) > 0
            if a + b > room or self.counts[b] == (b == without):
                high -= 1
            else:
                best = max(best, a + b) if there else best
                low += 1
        return best


def fixed_sets(stock: Stock, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Takes out sets that dominate all others with the same longest piece:
    ``(lengths, how many)``."""
    fixed = []
    for length in sorted(stock.lengths, reverse=True):
        while there := stock.counts.get(length, 0):
            room = capacity - length
            at = bisect_right(stock.lengths, room) - 1
            if at >= 0 and stock.lengths[at] == length and there == 1:
                at -= 1
            if at < 0:
                fixed.append(((length,), there))
                stock.take(length, there)
                break
            partner = stock.lengths[at]
            if partner < room:
                two, three = stock.smallest(2, length), stock.smallest(3, length)
                if two is not None and two <= room and (
                    three is not None and three <= room or stock.best_pair(room, length) > partner
                ):
                    break
            n = there // 2 if partner == length else min(there, stock.counts[partner])
            fixed.append(((length, partner), n))
            stock.take(length, n)
            stock.take(partner, n)
    return fixed


def best_fit(stock: Stock, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Packs the rest, longest first, each piece where it leaves least room."""
    open_sets: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms: list[int] = []
    packed = []

    def put(lengths: tuple[int, ...], room: int, n: int) -> None:
        if not room:
            packed.append((lengths, n))
            return
        if room not in open_sets:
            rooms.insert(bisect_left(rooms, room), room)
        open_sets[room].append((lengths, n))

    for length in sorted(stock.lengths, reverse=True):
        left = stock.counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                many = capacity // length
                if left >= many:
                    put((length,) * many, capacity - many * length, left // many)
                if left % many:
                    put((length,) * (left % many), capacity - left % many * length, 1)
                break
            room = rooms[at]
            lengths, n = open_sets[room].pop()
            if not open_sets[room]:
                del open_sets[room]
                rooms.pop(at)
            fit = room // length
            if left >= fit:
                used = min(n, left // fit)
            else:
                used, fit = 1, left
            if n > used:
                put(lengths, room, n - used)
            put(lengths + (length,) * fit, room - fit * length, used)
            left -= used * fit
    return packed + [x for sets in open_sets.values() for x in sets]


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """All sequences as ``(lengths, how many)`` from the number of pieces of
    each length."""
    stock = Stock(counts)
    return fixed_sets(stock, capacity) + best_fit(stock, capacity)


def places(planned: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """For ranges of ranks within a length: their keys in order, and the first
    sequence and the offset that they take."""
    used, sequence, rows = Counter(), 0, []
    for lengths, n in planned:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return (table[:, 0] << 40) + table[:, 1], table[:, 1], table[:, 2], table[:, 3]


def pieces(docs: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenized documents, each ended by id 0 and cut where longer than a
    sequence: the document's columns but text, then ``piece``, ``start``,
    ``length``, ``ids_crc32``, and the piece's ``part`` and ``nth`` among pieces
    of its length there."""
    kept = [c for c in docs.columns if c == "doc_id"]
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1)
            for first, end in row_blocks(text_bytes(texts)[1]):
                ids, counts = tokenizer(path).encode([t or "" for t in texts.slice(first, end - first).to_pylist()])
                ids = np.insert(ids, np.cumsum(counts), END_ID).astype("<u4")
                counts = counts + 1
                cuts = -(-counts // capacity)
                row = np.repeat(np.arange(len(counts)), cuts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
                length = np.minimum(capacity, counts[row] - piece * capacity)
                data, until = ids.tobytes(), np.cumsum(length) * 4
                crc = [zlib.crc32(data[a:b]) for a, b in zip(until - length * 4, until)]
                order = np.argsort(length, kind="stable")
                ordered = length[order]
                nth = np.empty(len(length), np.int64)
                nth[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered) + seen[ordered]
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays([
                    doc_ids.slice(first, end - first).take(pa.array(row)), pa.array(piece, pa.int32()),
                    pa.array(piece * capacity), pa.array(length), pa.array(crc, pa.int64()),
                    pa.array(np.full(len(row), part), pa.int32()), pa.array(nth),
                ], names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    return docs.select(*kept, "text").mapInArrow(run, schema)


def pack(docs: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """The place of every piece of every document: ``sequence_id`` and
    ``offset``. Null texts count as empty, and an empty text is one id long.
    Repeated rows are packed like any others; no documents give no rows."""
    ensure_checkpoint_dir(docs.sparkSession)
    cut = pieces(docs, path, capacity).checkpoint()
    sizes = cut.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    keys, first_rank, first_sequence, offsets = places(plan(counts, capacity))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranked = cut.join(sizes.select("length", "part", F.coalesce(before, F.lit(0)).alias("before")), ["length", "part"])
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    rows = ranked.select(*names, (F.col("before") + F.col("nth")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, (length << 40) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(first_sequence[at] + rank - first_rank[at]), pa.array(offsets[at])],
                names=[*names, "sequence_id", "offset"])

    return rows.mapInArrow(place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
