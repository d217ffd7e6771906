"""Removal of passages that a corpus repeats, byte for byte.

A byte is repeated if some string of ``length`` bytes that covers it also starts
anywhere else in the corpus. Strings are compared through the Burrows-Wheeler
transform of a collection, built column by column: each round inserts one more
symbol in front of every string, sorts the strings by it and updates how long a
prefix each shares with its neighbour. Equal strings of ``length`` symbols are
then neighbours that share such a prefix.

A transform of a whole corpus would need as many rounds as its longest text has
bytes, each over all that was inserted before. Here each task transforms short
strings that can match at all, and only at the same column:

1. Every ``length``-byte window has an anchor: its 32-byte gram of lowest hash,
   the leftmost of equals. Equal windows have equal anchors at the same place.
   Windows in a row share an anchor, so there are about 85 bytes to an anchor.
2. An anchor that occurs once can't lie in a repeated window. Of the others, the
   stretches of text that their windows cover are compared by hash; equal ones
   are repeated throughout and stand for one another from here on.
3. Anchors that still have different stretches go through the transform, aligned
   at their anchor, so that the number of rounds is bounded by the window. An
   anchor with more stretches than a task should hold (``MOST_STRETCHES``) has
   its windows compared by hash instead, with partial counts before the shuffle.

The external files read in sequence are Spark's sorted shuffle files.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.llm.flat_text import (
    BLOCK_BYTES, SliceHashes, expanded, group_tables, join_by_text, mix, ranges, row_blocks, squeezed, text_bytes,
)
from folioscope.sources.workspace import materialize

LENGTH, GRAM = 200, 32
MOST_STRETCHES = 200_000
POSITION = np.uint64((1 << 24) - 1)


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """For texts in ``data`` between ``offsets``, the runs of windows that share
    an anchor: where each begins, its number of windows, the anchor's place in
    it, and hashes of the anchor and of the covered text."""
    width = length - gram + 1
    hashes = SliceHashes(mix(data.astype(np.uint64) + np.uint64(1)))
    at = np.arange(len(data) - gram + 1)
    lowest = hashes.of(at, at + gram) & ~POSITION | at.astype(np.uint64)
    size = 1
    while size * 2 <= width:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    if width > size:
        lowest = np.minimum(lowest[:size - width], lowest[width - size:])
    anchor = (lowest & POSITION).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int8)
    long = np.diff(offsets) >= length
    inside[offsets[:-1][long]] = 1
    inside[offsets[1:][long] - length + 1] -= 1
    inside = np.cumsum(inside, dtype=np.int8)[:len(anchor)] > 0
    change = np.ones(len(anchor) + 1, bool)
    change[1:-1] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
    begins = offsets[:-1][long]
    change[begins] = True
    edges = np.flatnonzero(change)
    first, windows = edges[:-1], np.diff(edges)
    keep = inside[first]
    first, windows = first[keep], windows[keep]
    place = anchor[first]
    left = place - first
    text = hashes.of(first, first + windows + length - 1)
    return first, windows, left, hashes.of(place, place + gram), mix(text + left.astype(np.uint64))


def anchored(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """The stretches of all documents. One that a text repeats is one row, with
    its later starts in ``more``, so that a line repeated everywhere is counted
    before it is shuffled."""
    names = ["doc_id", "copy", "start", "windows", "left", "anchor", "stretch", "more"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            for first, end in row_blocks(offsets):
                begin, stop = offsets[first], offsets[end]
                for a in range(begin, stop, 8 * BLOCK_BYTES):  # one very long text is read in overlapping parts
                    b = min(stop, a + 8 * BLOCK_BYTES + length - 1)
                    if b - a < length:
                        continue
                    ends = np.clip(offsets[first:end + 1], a, b) - a
                    start, windows, left, anchor, stretch = stretches(data[a:b], ends, length, gram)
                    row = np.searchsorted(ends, start, "right") - 1
                    place = (start + a - offsets[row + first]).astype(np.int32)
                    order = np.lexsort((place, stretch, anchor, row))
                    same = np.zeros(len(order), bool)
                    same[1:] = np.all([x[order[1:]] == x[order[:-1]] for x in (stretch, anchor, row)], axis=0)
                    begins = np.flatnonzero(~same)
                    again = np.diff(begins, append=len(order)) - 1
                    more = pa.ListArray.from_arrays(
                        pa.array(np.concatenate(([0], np.cumsum(again))).astype(np.int32)), pa.array(place[order[same]]))
                    once = order[begins]
                    row, place, windows, left, anchor, stretch = (x[once] for x in (row, place, windows, left, anchor, stretch))
                    taken = pa.array(row + first)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(taken), batch.column(1).take(taken),
                        pa.array(place), pa.array(windows.astype(np.int32)),
                        pa.array(left.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64)),
                        pc.if_else(pa.array(again > 0), more, None),
                    ], names=names)

    return docs.mapInArrow(run, "doc_id bigint, copy bigint, start int, windows int, left int, anchor bigint, stretch bigint, more array<int>")


def shared_columns(group, rank, left, windows, data, offsets, length: int, gram: int, later: bool) -> np.ndarray:
    """Inserts columns of symbols, from the last to the first, into the
    transform of all strings. Strings are aligned at their anchors and compared
    within their group.

    Returns which windows (by string and start column, from the longest possible
    left part) also occur in another string or, if ``later``, in one of lower
    rank.
    """
    n, widest = len(group), length - gram
    sizes = windows + length - 1
    table = np.zeros((2 * widest + gram, n), np.int16)
    row = np.repeat(np.arange(n), sizes)
    column = ranges(widest - left, sizes)
    table[column, row] = data[ranges(offsets, sizes)].astype(np.int16) + 1
    shared = np.zeros((n, widest + 1), bool)
    order = np.argsort(group, kind="stable")
    ordered = group[order].astype(np.int64)
    new_group = np.diff(ordered, prepend=-1) != 0
    common = np.zeros(n, np.int16)
    for c in range(len(table) - 1, -1, -1):
        symbol = table[c][order]
        moved = np.argsort(ordered * 257 + symbol, kind="stable")
        # the shared prefix of new neighbours is the least over all that lay between them
        came_from = np.concatenate(([0], moved[:-1]))
        gap = moved - came_from
        same = ~new_group & (np.concatenate(([-1], symbol[moved][:-1])) == symbol[moved]) & (symbol[moved] > 0)
        least, level, span = np.zeros(n, np.int16), common, 1
        widest_gap = int(gap[same].max()) if same.any() else 0
        while span <= widest_gap:
            now = np.flatnonzero(same & (gap >= span) & (gap < 2 * span))
            least[now] = np.minimum(level[came_from[now] + 1], level[moved[now] - span + 1])
            level = np.minimum(level, np.concatenate((level[span:], np.zeros(min(span, n), np.int16)))[:n])
            span *= 2
        common = np.where(same, least + 1, 0).astype(np.int16)
        order = order[moved]
        if c <= widest:
            begins = np.flatnonzero(common < length)
            count = np.diff(begins, append=n)
            if later:
                first = np.repeat(np.minimum.reduceat(rank[order], begins), count)
                shared[order, c] = first < rank[order]
            else:
                shared[order, c] = np.repeat(count > 1, count)
    return shared


def transformed(contexts: DataFrame, length: int, gram: int, later: bool) -> DataFrame:
    """Runs of shared windows of each stretch, from the transforms of groups
    that lie together in a sorted partition."""
    names = ["anchor", "stretch", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in group_tables(batches, "anchor", 4 * length):
            anchor, start, copy = (table.column(c).to_numpy() for c in ("anchor", "start", "copy"))
            known = table.column("doc_id").is_valid().to_numpy()
            doc_id = table.column("doc_id").fill_null(0).to_numpy()
            left, windows = (table.column(c).to_numpy().astype(np.int64) for c in ("left", "windows"))
            place = (start, copy, doc_id, known)
            order = np.lexsort(place)
            rank = np.empty(len(order), np.int64)
            # rows equal in id and text are one occurrence
            rank[order] = np.cumsum(np.any([np.diff(x[order].astype(np.int64), prepend=0) != 0 for x in place], axis=0))
            text = table.column("context").combine_chunks().cast(pa.large_binary())
            text = text.chunk(0) if isinstance(text, pa.ChunkedArray) else text
            offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text)]
            group = np.cumsum(np.diff(anchor, prepend=anchor[0]) != 0)
            shared = shared_columns(group, rank, left, windows, np.frombuffer(text.buffers()[2], np.uint8), offsets, length, gram, later)
            edge = np.diff(np.pad(shared, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            row, low = np.nonzero(edge == 1)
            high = np.nonzero(edge == -1)[1]
            shift = length - gram - left[row]
            yield pa.RecordBatch.from_arrays([
                pa.array(anchor[row]), table.column("stretch").combine_chunks().take(pa.array(row)) if len(row) else pa.array([], pa.int64()),
                pa.array((low - shift).astype(np.int32)), pa.array((high - shift).astype(np.int32))], names=names)

    ordered = contexts.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(run, "anchor bigint, stretch bigint, low int, high int")


def hashed(contexts: DataFrame, length: int, later: bool) -> DataFrame:
    """The same for anchors with too many stretches for one task: windows are
    compared by hash."""
    at = F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
    windows = contexts.select("anchor", "stretch", F.struct("doc_id", "copy", "start", "stretch").alias("first"), "context", at.alias("low"))
    windows = windows.withColumn("window", F.xxhash64(F.substring("context", F.col("low") + 1, F.lit(length)))).drop("context")
    known = windows.groupBy("anchor", "window").agg(F.count("*").alias("n"), F.min("first").alias("lowest")).where("n > 1")
    found = windows.join(known, ["anchor", "window"])
    if later:
        found = found.where(F.col("lowest") < F.col("first"))
    return found.select("anchor", "stretch", "low", (F.col("low") + 1).alias("high"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, later: bool = False, most: int = MOST_STRETCHES) -> DataFrame:
    """Spans of bytes that are repeated, by ``doc_id`` and ``copy`` (a hash that
    tells texts of one id apart): an array of ``(begin, end)``, which may
    overlap.

    With ``later``, a string's first occurrence (by id, then place) is left out.
    Rows equal in id and text then count as one occurrence.
    """
    gram = min(GRAM, max(4, length // 4))
    texts = docs.select("doc_id", F.xxhash64("text").alias("copy"), F.coalesce("text", F.lit("")).alias("text"))
    found = anchored(texts, length, gram)
    times = 1 + F.when(F.col("more").isNull(), 0).otherwise(F.size("more"))
    again = found.groupBy("anchor").agg(F.sum(times).alias("n")).where("n > 1").select("anchor")
    found = materialize(found.join(again, "anchor"), "anchors")
    first = F.min(F.struct("doc_id", "copy", "start")).alias("first")
    kinds = materialize(found.groupBy("anchor", "stretch", "left", "windows").agg(F.sum(times).alias("n"), first), "stretches")
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    contexts = materialize(with_context(kinds.join(mixed, "anchor"), texts, length), "contexts")
    shared = transformed(contexts.where(F.col("kinds") <= most), length, gram, later).unionByName(
        hashed(contexts.where(F.col("kinds") > most), length, later))
    repeated = shared.withColumn("first", F.lit(None).cast(kinds.schema["first"].dataType)).unionByName(
        kinds.where("n > 1").select("anchor", "stretch", F.lit(0).alias("low"), F.col("windows").alias("high"), "first"))
    starts = F.concat(F.array("start"), F.coalesce("more", F.array().cast("array<int>")))
    if later:
        here = F.struct("doc_id", "copy", "start") == F.col("first")
        starts = F.when(F.coalesce(here, F.lit(False)), F.coalesce("more", F.array().cast("array<int>"))).otherwise(starts)
    spans = F.transform(starts, lambda at: F.struct((at + F.col("low")).alias("begin"), (at + F.col("high") + (length - 1)).alias("end")))
    return found.join(repeated, ["anchor", "stretch"]).select("doc_id", "copy", spans.alias("spans")).groupBy("doc_id", "copy").agg(
        F.flatten(F.collect_list("spans")).alias("spans"))


def with_context(kinds: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Adds the text of each stretch, taken from where it occurs first."""
    names = ["anchor", "stretch", "left", "windows", "kinds", "start"]
    asked = kinds.select(*names[:-1], "first.*").groupBy("doc_id", "copy").agg(F.collect_list(F.struct(*names)).alias("asked"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                data, _ = text_bytes(expanded(row.column(2)))
                fields = row.column(3).flatten()
                start, windows = (fields.field(n).to_numpy() for n in ("start", "windows"))
                parts = [data[a:a + w + length - 1].tobytes() for a, w in zip(start, windows)]
                same = [pa.repeat(row.column(c)[0], len(parts)) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [*same, *(fields.field(n) for n in names), pa.array(parts, pa.binary())], names=["doc_id", "copy", *names, "context"])

    schema = "doc_id bigint, copy bigint, anchor bigint, stretch bigint, left int, windows int, kinds bigint, start int, context binary"
    joined = join_by_text(squeezed(texts), asked)
    return joined.select("doc_id", "copy", "text", "asked").mapInArrow(run, schema)


def union(spans: np.ndarray) -> np.ndarray:
    """Overlapping and touching spans as one, in order."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    ends = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate(([True], spans[1:, 0] > ends[:-1]))
    return np.stack([spans[new, 0], ends[np.concatenate((np.flatnonzero(new)[1:] - 1, [len(spans) - 1]))]], 1)


def whole_characters(spans: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Spans widened to the UTF-8 characters that they cut."""
    inner = np.append(text & 0xC0 == 0x80, False)
    begin, end = spans.T.copy()
    for _ in range(3):
        begin -= inner[begin]
        end += inner[end]
    return union(np.stack([begin, end], 1))


def remove_repeats(docs: DataFrame, length: int = LENGTH, later: bool = False, most: int = MOST_STRETCHES, characters: bool = False) -> DataFrame:
    """Each row of ``docs`` with ``kept`` (the remaining bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans``, which replace columns of those names. Null
    texts count as empty; texts shorter than ``length`` stay whole. With
    ``characters``, cut characters go whole, so that the rest is still UTF-8."""
    results = ["kept", "n_bytes", "n_removed", "n_spans"]
    names = [c for c in docs.columns if c not in (*results, "copy", "spans")]
    texts = squeezed(docs.select(*names, F.xxhash64("text").alias("copy")))
    rows = join_by_text(texts, repeated_spans(docs, length, later, most), "left").select(*names, "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, at = batch.columns[:-1], names.index("text")
            texts = expanded(columns[at])
            columns[at] = texts.cast(pa.string())
            data, offsets = text_bytes(texts)
            kept, removed, counts = [], [], []
            spans = batch.column(len(names))
            ends = np.concatenate(([0], np.cumsum(spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
            flat = spans.flatten()
            pairs = np.stack([flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1)], 1)
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                if ends[i] == ends[i + 1]:
                    kept.append(data[a:b].tobytes())
                    removed.append(0)
                    counts.append(0)
                    continue
                cut = union(pairs[ends[i]:ends[i + 1]])
                if characters:
                    cut = whole_characters(cut, data[a:b])
                inner = np.concatenate(([0], cut.ravel(), [b - a])) + a
                kept.append(b"".join(data[x:y].tobytes() for x, y in zip(inner[::2], inner[1::2])))
                removed.append(int((cut[:, 1] - cut[:, 0]).sum()))
                counts.append(len(cut))
            yield pa.RecordBatch.from_arrays([
                *columns, pa.array(kept, pa.binary()), pa.array(np.diff(offsets)),
                pa.array(removed, pa.int64()), pa.array(counts, pa.int64())], names=[*names, *results])

    added = {"kept": F.lit(b""), "n_bytes": F.lit(0).cast("bigint"), "n_removed": F.lit(0).cast("bigint"), "n_spans": F.lit(0).cast("bigint")}
    return rows.mapInArrow(run, docs.select(*names).withColumns(added).schema)


def removal_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """How much of every document is repeated, and a digest of the rest."""
    return remove_repeats(docs.select("doc_id", "text"), length).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def keep_first_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Documents without passages that an earlier place already has; ``n_chars``
    follows the text where there is such a column. Documents without an id come
    first."""
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")
    cut = remove_repeats(docs.select("doc_id", "text", others), length, later=True, characters=True)
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.col("kept").cast("string")).otherwise(F.col("text"))
    columns = {c: F.col("row").getField(c) for c in docs.columns if c != "text"} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.length(text)).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return cut.select(*(columns[c].alias(c) for c in docs.columns))
