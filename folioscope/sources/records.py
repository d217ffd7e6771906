"""Records of delimited text files, each file read by many tasks.

A quoted value may hold line breaks, so whether a line starts a record depends on
all lines before it. Each task works out, for its own block of a file, where records
start in both cases: that the block begins outside quotes or within them. Of each
block only the state at its end and its last record start are needed to settle
which case holds in the next one. Lines that are a whole record stay where they
are; only the lines of longer records are gathered.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.sources.workspace import materialize

MARKS = ["line", "open_0", "open_1", "left_open_0", "left_open_1", "start_0", "start_1"]
BLOCKS = "file string, block long, within int, held_block long, held_line long"


def leaves_open(line: bytes, within: bool, sep: bytes) -> bool:
    """Whether a line ends within quotes, if it begins so or not. Only a quote that
    begins a value opens it; two in a row within quotes are a quote in the text."""
    at = 0
    while True:
        if not within and line[at:at + 1] == b'"':
            within, at = True, at + 1
        while within:
            at = line.find(b'"', at) + 1
            if not at:
                return True
            if line[at:at + 1] == b'"':
                at += 1
            else:
                within = False
        at = line.find(sep, at) + 1
        if not at:
            return False


class _Block:
    """What is known at some line of a block: its number, and for a block that
    begins outside quotes or within them, whether the line does so and where the
    last record started."""

    def __init__(self, key: int):
        self.key, self.line, self.open, self.start = key, 0, [False, True], [-1, -1]

    def mark(self, values: list, quoted: np.ndarray, sep: bytes) -> list[np.ndarray]:
        """``MARKS`` of the next lines; ``quoted`` are those with a quote."""
        n, first = len(values), self.line
        before, after = np.empty((2, n), bool), np.empty((2, n), bool)
        at = 0
        for i in quoted:
            for case in (0, 1):
                before[case, at:i + 1] = after[case, at:i] = self.open[case]
                self.open[case] = after[case, i] = leaves_open(values[i], self.open[case], sep)
            at = i + 1
        numbers = np.arange(first, first + n)
        starts = []
        for case in (0, 1):
            before[case, at:] = after[case, at:] = self.open[case]
            started = np.maximum.accumulate(np.where(before[case], -1, numbers))
            starts.append(np.maximum(started, self.start[case]))
            self.start[case] = int(starts[case][-1])
        self.line += n
        return [numbers, *before, *after, *starts]


def _marked_lines(spark: SparkSession, path: str, sep: str) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    lines = lines.withColumn("key", F.xxhash64("file", "block"))
    mark = sep.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            keys = batch.column("key").to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            for first, end in zip(cuts[:-1], cuts[1:]):
                if first == end:
                    continue
                if block is None or block.key != keys[first]:
                    block = _Block(keys[first])
                part = batch.slice(first, end - first)
                quoted = np.flatnonzero(pc.greater_equal(pc.find_substring(part.column("value"), b'"'), 0).to_numpy(zero_copy_only=False))
                values = part.column("value")
                marks = block.mark(_Lines(values), quoted, mark)
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *map(pa.array, marks)], [*part.schema.names[:3], *MARKS])

    return lines.mapInArrow(run, "value binary, file string, block long, line long, open_0 boolean, open_1 boolean, "
                                 "left_open_0 boolean, left_open_1 boolean, start_0 long, start_1 long")


class _Lines:
    """The values of an Arrow column, converted when asked for."""

    def __init__(self, column: pa.Array):
        self._column = column

    def __len__(self) -> int:
        return len(self._column)

    def __getitem__(self, i: int) -> bytes:
        return self._column[int(i)].as_py()


def _settle(blocks) -> list[tuple]:
    """For each block, given in order: does it begin within quotes, and where did
    the record start that it goes on with."""
    found, file = [], None
    for b in blocks:
        if b.file != file:
            file, within, held = b.file, 0, (0, 0)
        found.append((b.file, b.block, within, *held))
        start, left_open = ((b.start_0, b.left_open_0), (b.start_1, b.left_open_1))[within]
        if start >= 0:
            held = (b.block, start)
        within = int(left_open)
    return found


def read_records(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """The records of a file or folder, headers included: ``file``, ``at`` (rises
    with the place in the file; 0 for the header) and ``record``, the text with its
    line breaks. Empty lines between records are left out.

    The marked lines are written once to the shared work folder, as splits of a
    later read may fall elsewhere. The driver sees one row for each split."""
    lines = materialize(_marked_lines(spark, path, sep), "marked_lines")
    blocks = lines.groupBy("file", "block").agg(
        *(F.max_by(c, "line").alias(c) for c in ("left_open_0", "left_open_1")), F.max("start_0").alias("start_0"), F.max("start_1").alias("start_1"))
    settled = spark.createDataFrame(_settle(blocks.orderBy("file", "block").collect()), BLOCKS)
    rows = lines.join(F.broadcast(settled), ["file", "block"])

    def case(name: str):
        return F.when(F.col("within") == 0, F.col(f"{name}_0")).otherwise(F.col(f"{name}_1"))

    rows = rows.select("file", "block", "line", F.col("value").cast("string").alias("value"), "held_block", "held_line",
                       case("start").alias("start"), (case("open") | case("left_open")).alias("is_part"))
    whole = rows.where("not is_part").select("file", (F.col("block") + F.col("line")).alias("at"), "value")
    started = F.when(F.col("start") >= 0, F.col("block") + F.col("start")).otherwise(F.col("held_block") + F.col("held_line"))
    parts = rows.where("is_part").groupBy("file", started.alias("at")).agg(
        F.sort_array(F.collect_list(F.struct("block", "line", "value"))).alias("parts"))
    joined = parts.select("file", "at", F.array_join("parts.value", "\n").alias("value"))
    text = F.make_valid_utf8("value") if encoding == "UTF-8" else F.decode(F.col("value").cast("binary"), encoding)
    records = whole.unionByName(joined).select("file", "at", text.alias("record"))
    ended = F.when(F.endswith("record", F.lit("\r")), F.left("record", F.length("record") - 1)).otherwise(F.col("record"))
    return records.withColumn("record", ended).where("record != ''")
