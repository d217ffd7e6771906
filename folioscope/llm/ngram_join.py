"""Near-duplicate documents: an exact join on the Jaccard likeness of their sets
of word n-grams (shingles).

Shingles are hashed into ``GROUPS`` groups, and a set's counts per group are a
point. Two sets have at most the sum of their points' smaller coordinates in
common, so an R-tree over points rules out most pairs by the upper corners of
its boxes. Points of larger sets are all much alike, so these sets also have an
*outline*, two to four bits for each shingle: a bit that only one of two sets has
stands for a shingle that they don't share. It rules out texts that share passages but
not enough of them. What passes is verified on the whole texts.

* Only sets that share a shingle of their *prefix* can be alike enough: with all
  shingles in one fixed order, the first ``n - ceil(n * percent / 100) + 1`` of
  each. The order puts very common shingles last, so passages that many
  documents share don't bring them together. Sets of near sizes sharing a prefix
  shingle form a block, and each block has its own tree. Of blocks of the same sets one
  is kept, as near copies share most of their prefixes.
* Equal sets are joined as one. In large groups of near copies it is enough to
  know what hangs together: first every set is verified against its partner with
  most partners in the block, then only pairs that are still apart. Sets without any
  partner are left out of the second pass.
* Blocks of more than ``PART`` sets are dealt in parts, and each two parts are
  compared in a task of their own. A task holds ``PAIRS_HELD`` pairs at most.

No pair is lost: the prefix and the points bound the overlap from above, and
which shingles count as common only changes the order.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.llm.flat_text import (
    SliceHashes, expanded, group_tables, join_by_text, mix, ranges, row_blocks, squeezed, text_bytes,
    unsqueezed, word_hashes,
)
from folioscope.operators.components import connected_components
from folioscope.sources.workspace import ensure_checkpoint_dir, materialize

GROUPS, FAN_OUT = 128, 8
BUCKETS, HEAVY_PER_TASK, HEAVY = 1 << 20, 2048, 16384
PAIRS_AT_ONCE, PAIRS_HELD = 1 << 16, 1 << 21
PART = 8192
LARGE, OUTLINE_BITS, OUTLINE_HELD = GROUPS // 2, 1 << 15, 1 << 24


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, in order, and their number. A-Z
    count as a-z; ASCII white space parts words; a text of fewer words is one
    shingle, and one without words has none."""
    offsets, data = offsets - offsets[0], data[offsets[0]:offsets[-1]]
    rows = len(offsets) - 1
    data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    inside = (data != 32) & ((data < 9) | (data > 13))
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    start = np.flatnonzero(inside & (~np.concatenate(([False], inside[:-1])) | first[:-1]))
    end = np.flatnonzero(inside & (~np.concatenate((inside[1:], [False])) | first[1:])) + 1
    word = word_hashes(data, start, end)
    counts = np.bincount(np.searchsorted(offsets, start, "right") - 1, minlength=rows)
    shingles = np.where(counts, np.maximum(counts - words + 1, 1), 0)
    at = ranges(np.cumsum(counts) - counts, shingles)
    row = np.repeat(np.arange(rows), shingles)
    hashes = SliceHashes(word).of(at, at + np.minimum(words, counts)[row])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.bincount(row[new], minlength=rows)


def outline(hashes: np.ndarray) -> bytes:
    """Bits that the shingles of a larger set map to; nothing for small sets."""
    if len(hashes) < LARGE:
        return b""
    size = min(2 << (len(hashes) - 1).bit_length(), OUTLINE_BITS)
    bits = np.zeros(size, bool)
    bits[mix(hashes) & np.uint64(size - 1)] = True
    return np.packbits(bits).tobytes()


class Outlines:
    """The outlines of rows of ``n`` shingles."""

    def __init__(self, column: list[bytes], n: np.ndarray):
        self._bits, self._n = np.frombuffer(b"".join(column), np.uint8), n
        self._size = np.fromiter(map(len, column), np.int64, len(column))
        self._start = np.cumsum(self._size) - self._size

    def _folded(self, rows: np.ndarray, size: int, width: int) -> np.ndarray:
        bits = self._bits[self._start[rows][:, None] + np.arange(size)]
        return np.bitwise_or.reduce(bits.reshape(len(rows), -1, width), 1)

    def allow(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Which pairs of rows may be alike enough."""
        passes = np.ones(len(a), bool)
        sizes = self._size[a] << 32 | self._size[b]
        for key in np.unique(sizes[np.minimum(self._size[a], self._size[b]) > 0]):
            x, y = int(key) >> 32, int(key) & 0xFFFFFFFF
            pairs = np.flatnonzero(sizes == key)
            for at in np.array_split(pairs, len(pairs) * max(x, y) // OUTLINE_HELD + 1):
                left, right = self._folded(a[at], x, min(x, y)), self._folded(b[at], y, min(x, y))
                a_n, b_n = self._n[a[at]], self._n[b[at]]
                overlap = np.minimum(a_n - np.bitwise_count(left & ~right).sum(1, dtype=np.int64),
                                     b_n - np.bitwise_count(right & ~left).sum(1, dtype=np.int64))
                passes[at] = (100 + percent) * overlap >= percent * (a_n + b_n)
        return passes


def signatures(texts: DataFrame, words: int) -> DataFrame:
    """Each row's set: its size, a hash of it (``node``), its point and its outline. The last
    row of a partition has no document but the buckets of shingles that are most
    common there."""
    names = ["doc_id", "copy", "n", "node", "point", "outline", "buckets", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            for first, end in row_blocks(offsets):
                hashes, n = shingle_sets(data, offsets[first:end + 1], words)
                seen += np.bincount((hashes >> np.uint64(44)).astype(np.int64), minlength=BUCKETS)
                row = np.repeat(np.arange(len(n)), n)
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes))))
                until = np.cumsum(n)
                node = mix(sums[until] - sums[until - n] + n.astype(np.uint64)).view(np.int64)
                group = (hashes % np.uint64(GROUPS)).astype(np.int64)
                points = np.bincount(row * GROUPS + group, minlength=len(n) * GROUPS)
                points = np.minimum(points, 255).astype(np.uint8).reshape(-1, GROUPS)
                nothing = pa.nulls(len(n), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, end - first), batch.column(1).slice(first, end - first), pa.array(n),
                    pa.array(node), pa.array([p.tobytes() for p in points], pa.binary()),
                    pa.array([outline(hashes[end - size:end]) for end, size in zip(until, n)], pa.binary()), nothing, nothing], names=names)
        heavy = np.argpartition(-seen, HEAVY_PER_TASK)[:HEAVY_PER_TASK]
        yield pa.RecordBatch.from_arrays([
            pa.array([None], pa.int64()), pa.array([None], pa.int64()), pa.array([None], pa.int64()), pa.array([None], pa.int64()),
            pa.array([None], pa.binary()), pa.array([None], pa.binary()), pa.array([heavy]), pa.array([seen[heavy]])], names=names)

    return texts.mapInArrow(run, "doc_id bigint, copy bigint, n bigint, node bigint, point binary, outline binary, buckets array<bigint>, counts array<bigint>")


def prefixes(texts: DataFrame, common: np.ndarray, words: int, percent: int) -> DataFrame:
    """The prefix shingles of each set and its size, once in each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = np.empty(0, np.uint64)
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for first, end in row_blocks(offsets):
                hashes, n = shingle_sets(data, offsets[first:end + 1], words)
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes))))
                until = np.cumsum(n)
                node = mix(sums[until] - sums[until - n] + n.astype(np.uint64))
                own = np.zeros(len(n), bool)
                own[np.unique(node, return_index=True)[1]] = True
                own &= ~np.isin(node, done) & (n > 0)
                done = np.concatenate((done, node[own]))
                row = np.repeat(np.arange(len(n)), n)
                keep = own[row]
                hashes, row = hashes[keep], row[keep]
                order = np.lexsort((hashes, common[(hashes >> np.uint64(44)).astype(np.int64)], row))
                hashes, row = hashes[order], row[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                short = place <= n[row] - -(-n[row] * percent // 100)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[short].view(np.int64)), pa.array(node[row[short]].view(np.int64)), pa.array(n[row[short]])],
                    names=["shingle", "node", "n"])

    return texts.select("text").mapInArrow(run, "shingle bigint, node bigint, n bigint")


def of_near_sizes(rows: DataFrame, percent: int) -> DataFrame:
    """Rows of ``shingle``, ``node`` and ``n`` whose set has another one beside it that
    is not too small or too large to be alike enough."""
    by_size = Window.partitionBy("shingle").orderBy("n")
    near = (F.lag("n").over(by_size) * 100 >= F.col("n") * percent) | (F.col("n") * 100 >= F.lead("n").over(by_size) * percent)
    return rows.withColumn("near", near).where("near").drop("near")


def passing_pairs(block, label, side, n, points, percent: int,
                  outlines: Outlines | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one block and different labels whose points and outlines allow enough
    overlap, found by walking all blocks' trees together, some at a time. Rows
    are sorted by block; boxes hold rows that follow each other. Rows of one
    ``side`` are not compared, unless it is -1."""
    upper, least, begins = [points], [n], [np.arange(len(n) + 1)]
    blocks, one_label = [block], [label]
    while len(blocks[-1]) > len(np.unique(block)):
        own = blocks[-1]
        place = np.arange(len(own)) - np.searchsorted(own, own)
        first = np.flatnonzero(place % FAN_OUT == 0)
        upper.append(np.maximum.reduceat(upper[-1], first))
        least.append(np.minimum.reduceat(least[-1], first))
        low, high = np.minimum.reduceat(one_label[-1], first), np.maximum.reduceat(one_label[-1], first)
        one_label.append(np.where((low == high) & (low >= 0), low, -1))
        begins.append(np.append(first, len(own)))
        blocks.append(own[first])
    found, held = [], 0
    for a in range(0, len(n), 4096):
        row = np.arange(a, min(len(n), a + 4096))
        frontier = [(row, np.searchsorted(blocks[-1], block[row]), len(blocks) - 1)]
        while frontier:
            row, box, level = frontier.pop()
            if len(row) > PAIRS_AT_ONCE:
                half = len(row) // 2
                frontier += [(row[:half], box[:half], level), (row[half:], box[half:], level)]
                continue
            if level == 0:
                earlier = (box < row) & ((side[row] < 0) | (side[box] != side[row]))
                row, box = row[earlier], box[earlier]
            apart = one_label[level][box] != label[row]
            row, box = row[apart], box[apart]
            overlap = np.minimum(points[row], upper[level][box]).sum(1, dtype=np.int64)
            # a full coordinate may stand for more
            open_end = ((points[row] == 255) & (upper[level][box] == 255)).any(1)
            passes = ((100 + percent) * overlap >= percent * (n[row] + least[level][box])) | open_end
            row, box = row[passes], box[passes]
            if level == 0 and outlines:
                passes = outlines.allow(row, box, percent)
                row, box = row[passes], box[passes]
            if level == 0:
                found.append((row, box))
                held += len(row)
                if held >= PAIRS_HELD:
                    yield tuple(map(np.concatenate, zip(*found)))
                    found, held = [], 0
            elif len(row):
                first, end = begins[level][box], begins[level][box + 1]
                frontier.append((np.repeat(row, end - first), ranges(first, end - first), level - 1))
    if held:
        yield tuple(map(np.concatenate, zip(*found)))


def best_partners(sweep: Callable[[], Iterator[tuple[np.ndarray, np.ndarray]]], node: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each row that has partners, its partner with most partners, and how many
    those are. Pairs are found a second time if they are too many to hold."""
    degree, chunks, last = np.zeros(len(node), np.int64), 0, []
    for a, b in sweep():
        degree += np.bincount(a, minlength=len(node)) + np.bincount(b, minlength=len(node))
        chunks, last = chunks + 1, [(a, b)]
    by_rank = np.lexsort((node, degree))
    rank = np.empty(len(node), np.int64)
    rank[by_rank] = np.arange(len(node))
    best = np.full(len(node), -1)
    for a, b in last if chunks < 2 else sweep():
        np.maximum.at(best, a, rank[b])
        np.maximum.at(best, b, rank[a])
    a = np.flatnonzero(best >= 0)
    b = by_rank[best[a]]
    return a, b, degree[b]


def in_parts(rows: DataFrame) -> DataFrame:
    """Rows of ``shingle``, ``node`` and ``parts`` with the ``block`` to compare
    them in and their ``side`` there: a block for each part, with side -1, and one
    for each two parts."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    block = F.xxhash64("shingle", F.least("part", "other"), F.greatest("part", "other"))
    side = F.when(F.col("part") == F.col("other"), -1).otherwise(F.col("part"))
    return rows.select("node", "label", "n", "point", "outline", block.alias("block"), side.alias("side"))


def block_pairs(rows: DataFrame, percent: int, best_only: bool) -> DataFrame:
    """Distinct pairs ``(a, b)`` of nodes to verify from rows of ``shingle``,
    ``parts``, ``node``, ``label``, ``n``, ``point`` and ``outline``. With ``best_only`` each
    node that has partners is ``a`` once, beside the partner that has most
    partners itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in group_tables(batches, "block", 16 * GROUPS):
            block, side, node, label, n = (table.column(c).to_numpy() for c in ("block", "side", "node", "label", "n"))
            points = np.frombuffer(b"".join(table.column("point").to_pylist()), np.uint8).reshape(-1, GROUPS)
            order = np.lexsort((n, label, block))
            block, side, node, n, points = block[order], side[order], node[order], n[order], points[order]
            outlines = Outlines(table.column("outline").take(pa.array(order)).to_pylist(), n)
            dense = np.unique(label[order], return_inverse=True)[1]
            sweep = partial(passing_pairs, block, dense, side, n, points, percent, outlines)
            if best_only:
                a, b, partners = best_partners(sweep, node)
                found = [np.stack([node[a], node[b], partners], 1)]
            else:
                found = (np.unique(np.sort(np.stack([node[a], node[b], np.full(len(a), np.iinfo(np.int64).max)], 1), 1), axis=0) for a, b in sweep())
            for pairs in found:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in pairs.T], names=["a", "b", "partners"])

    grouped = in_parts(rows).repartition("block").sortWithinPartitions("block")
    pairs = grouped.mapInArrow(run, "a bigint, b bigint, partners bigint")
    if best_only:
        return pairs.groupBy("a").agg(F.max_by("b", F.struct("partners", "b")).alias("b"))
    return pairs.select("a", "b").distinct()


def verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose sets are alike enough; ``texts`` has each node's text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (left, left_at), (right, right_at) = (text_bytes(expanded(batch.column(i))) for i in (2, 3))
            for first, end in row_blocks(left_at + right_at - left_at[0] - right_at[0]):
                a, a_n = shingle_sets(left, left_at[first:end + 1], words)
                b, b_n = shingle_sets(right, right_at[first:end + 1], words)
                row = np.concatenate((np.repeat(np.arange(len(a_n)), a_n), np.repeat(np.arange(len(b_n)), b_n)))
                both = np.concatenate((a, b))
                order = np.lexsort((both, row))
                both, row = both[order], row[order]
                twice = (both[1:] == both[:-1]) & (row[1:] == row[:-1])
                common = np.bincount(row[1:][twice], minlength=len(a_n))
                alike = 100 * common >= percent * (a_n + b_n - common)
                yield batch.select([0, 1]).slice(first, end - first).filter(pa.array(alike))

    joined = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("a_text")), "a").join(
        texts.select(F.col("node").alias("b"), F.col("text").alias("b_text")), "b")
    return joined.select("a", "b", "a_text", "b_text").mapInArrow(run, "a bigint, b bigint")


def linked_texts(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``copy`` (a hash that tells texts of
    one id apart), ``n_shingles`` and ``group``, which links of at least
    ``percent`` likeness lead to.

    Null and empty texts, and texts of white space, have no shingles and are
    linked with nothing. Repeated rows are linked like any equal texts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.xxhash64("text").alias("copy"), F.coalesce("text", F.lit("")).alias("text"))
    signed = materialize(signatures(texts, words), "signatures")
    rows = signed.where("node is not null")
    heavy = signed.where("buckets is not null").select(F.explode(F.arrays_zip("buckets", "counts")).alias("x")).groupBy("x.buckets").agg(
        F.sum("x.counts").alias("n")).orderBy(F.desc("n"), "buckets").limit(HEAVY).toPandas()
    common = np.zeros(BUCKETS, np.int8)
    common[heavy["buckets"].to_numpy(np.int64)] = 1

    again = of_near_sizes(prefixes(texts, common, words, percent).repartition("shingle").distinct(), percent)
    # How many sets share a shingle, and which: a count and two sums of hashes.
    members = ["count(*)", "bit_xor(xxhash64(node))", "bit_xor(xxhash64(node, 1))"]
    members = F.struct(*(F.expr(f"{m} over (partition by shingle)").alias(f"m{i}") for i, m in enumerate(members)))
    again = materialize(again.select("shingle", "node", members.alias("members")), "shared_prefixes")
    parts = F.ceil(F.col("members.m0") / PART).cast("int").alias("parts")
    shared = again.groupBy("members").agg(F.min("shingle").alias("shingle")).select("shingle", parts)
    blocks = materialize(again.select("shingle", "node").join(shared, "shingle"), "blocks")
    nodes = rows.where("n > 0").groupBy("node").agg(
        F.min(F.struct("doc_id", "copy")).alias("first"), F.first("n").alias("n"),
        F.first("point").alias("point"), F.first("outline").alias("outline"))
    nodes = materialize(nodes.join(blocks.select("node").distinct(), "node"), "nodes")

    best = materialize(block_pairs(blocks.join(nodes, "node").withColumn("label", F.col("node")), percent, True), "pairs")
    pairs = best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    nodes = nodes.join(best.select(F.col("a").alias("node")), "node", "left_semi")
    kept = join_by_text(squeezed(texts), nodes.select("node", "first.*")).select("node", "text")
    kept = materialize(kept.dropDuplicates(["node"]), "texts")
    links = verified(pairs, kept, words, percent).checkpoint()
    labels = connected_components(links).withColumnRenamed("node", "linked")
    labelled = blocks.join(nodes.select("node"), "node").join(labels, F.col("node") == F.col("linked"), "left").select(
        "shingle", "parts", "node", F.coalesce("label", "node").alias("label"))
    apart = labelled.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("shingle")
    rest = block_pairs(labelled.join(apart, "shingle").join(nodes, "node"), percent, False).join(
        pairs, ["a", "b"], "left_anti")
    links = links.unionByName(verified(rest, kept, words, percent))
    labels = connected_components(links)

    members = rows.select("doc_id", "copy", "n", "node").join(labels, "node", "left")
    group = F.when(F.col("n") > 0, F.coalesce("label", "node"))
    return members.select("doc_id", "copy", F.col("n").alias("n_shingles"), group.alias("group"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id of its group."""
    members = linked_texts(docs, words, percent)
    lowest = members.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("lowest"))
    return members.join(lowest, "group", "left").select("doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))


def keep_first_of_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, the one of smallest id; those
    without an id come last. Of rows with equal ids and texts one stays."""
    members = linked_texts(docs, words, percent).where("group is not null")
    place = F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)), "copy")
    first = members.groupBy("group").agg(F.min(place).alias("first"))
    dropped = members.join(first, "group").where(place > F.col("first")).select(F.struct("doc_id", "copy").alias("key")).distinct()
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")
    rows = squeezed(docs.select("text", others, F.struct("doc_id", F.xxhash64("text").alias("copy")).alias("key")))
    marked = rows.withColumn("dropped", F.lit(False)).unionByName(dropped.withColumn("dropped", F.lit(True)), allowMissingColumns=True)
    whole = marked.groupBy("key").agg(F.max("dropped").alias("dropped"), *(F.first(c, ignorenulls=True).alias(c) for c in ("text", "row")))
    kept = unsqueezed(whole.where("not dropped").select("text", "row"))
    return kept.select(*(F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))
