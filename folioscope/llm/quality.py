"""A readable classifier of document quality: a generalised additive model with
pairwise interactions.

Every feature has a table with one value per bin, and a few pairs of features
have a two-dimensional table; a score is the sum of the looked-up values. The
tables grow by cyclic boosting: in each round every feature in turn gets a small
step from a shallow tree over its bins, so that no feature takes what another
explains as well. Pairs are chosen by what they explain of the remaining error.

Features describe the form of a text only. The model is fitted on at most
``MAX_LABELLED`` labelled rows, chosen by a hash of their id; features, scores
and counts cover every document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.llm.flat_text import SliceHashes, mix, row_blocks, text_bytes, without_texts
from folioscope.sources.workspace import ensure_checkpoint_dir

MAX_LABELLED = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE = 150, 40, 0.15
FEATURES = (
    "log_bytes", "upper", "digits", "spaces", "breaks", "marks", "exclaims", "other_bytes",
    "word_length", "distinct_words", "distinct_lines", "line_length",
)


def _kinds() -> np.ndarray:
    table = np.full(256, 7)
    for kind, chars in enumerate((range(65, 91), range(48, 58), (32, 9, 11, 12, 13), (10,), (33,), range(97, 123))):
        table[list(chars)] = kind
    table[[b for b in range(33, 127) if table[b] == 7]] = 6
    return table


KINDS = _kinds()


def distinct_share(hashes: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each row's items, how many there are and the share that is distinct."""
    order = np.lexsort((hashes, row))
    h, r = hashes[order], row[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
    counts = np.bincount(row, minlength=rows)
    return counts, np.bincount(r[new], minlength=rows) / np.maximum(counts, 1)


def form_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The features of texts that lie in ``data`` between ``offsets``."""
    offsets, data = offsets - offsets[0], data[offsets[0]:offsets[-1]]
    rows, sizes = len(offsets) - 1, np.diff(offsets)
    row = np.repeat(np.arange(rows), sizes)
    kind = KINDS[data]
    counts = np.bincount(row * 8 + kind, minlength=rows * 8).reshape(rows, 8)
    total = np.maximum(sizes, 1)
    letters = np.maximum(counts[:, 0] + counts[:, 5] + counts[:, 7], 1)
    hashes = SliceHashes(mix(data.astype(np.uint64) + np.uint64(1)))
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True

    def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        before = np.concatenate(([False], inside[:-1])) & ~first[:-1]
        after = np.concatenate((inside[1:], [False])) & ~first[1:]
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    (word, word_end), (line, line_end) = runs((kind != 2) & (kind != 3)), runs(kind != 3)
    words, distinct_words = distinct_share(hashes.of(word, word_end), row[word], rows)
    lines, distinct_lines = distinct_share(hashes.of(line, line_end), row[line], rows)
    return np.stack([
        np.log1p(sizes), counts[:, 0] / letters, counts[:, 1] / total, counts[:, 2] / total, counts[:, 3] / total,
        counts[:, 6] / total, counts[:, 4] / total, counts[:, 7] / total, sizes / np.maximum(words, 1),
        distinct_words, distinct_lines, np.log1p(sizes / np.maximum(lines, 1)),
    ], 1).astype(np.float32)


def with_features(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``copy`` (a hash that tells texts of one id apart) and the
    ``features`` of every whole text; null is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            for first, end in row_blocks(offsets):
                values = form_features(data, offsets[first:end + 1])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(end - first + 1, dtype=np.int32) * len(FEATURES)), pa.array(values.ravel()))
                same = [batch.column(c).slice(first, end - first) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([*same, lists], names=["doc_id", "copy", "features"])

    return docs.select("doc_id", F.xxhash64("text").alias("copy"), "text").mapInArrow(
        run, "doc_id bigint, copy bigint, features array<float>")


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A step for every bin: the bins are split where that explains the
    gradient best, and each side again."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    step = np.full(len(g), g[-1] / (w[-1] + 1.0))
    if depth and len(g) > 1:
        gain = g[:-1] ** 2 / (w[:-1] + 1.0) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1.0)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > g[-1] ** 2 / (w[-1] + 1.0) + 1e-9:
            step[:cut] = shallow_tree(gradient[:cut], weight[:cut], depth - 1)
            step[cut:] = shallow_tree(gradient[cut:], weight[cut:], depth - 1)
    return step


@dataclass
class AdditiveModel:
    """Lookup tables over binned features."""

    base: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance, from 0 to 1, that a row is of label 1."""
        bins = [np.searchsorted(c, x, "right") for c, x in zip(self.cuts, features.T)]
        total = np.full(len(features), self.base)
        for table, at in zip(self.tables, bins):
            total += table[at]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[bins[a] * PAIR_BINS // BINS, bins[b] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fits the tables; without labelled rows every score is one half."""
    n = features.shape[1]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))), [np.empty(0)] * n, [np.zeros(BINS) for _ in range(n)], [], [])
    if not len(labels):
        return model
    model.cuts = [np.unique(np.quantile(x, np.arange(1, BINS) / BINS)) for x in features.T]
    bins = [np.searchsorted(c, x, "right") for c, x in zip(model.cuts, features.T)]
    total = np.full(len(labels), model.base)

    def boost(at: np.ndarray, table: np.ndarray, tree) -> None:
        chance = 1 / (1 + np.exp(-total))
        flat = table.ravel()
        gradient = np.bincount(at, labels - chance, flat.size).reshape(table.shape)
        weight = np.bincount(at, chance * (1 - chance), flat.size).reshape(table.shape)
        step = RATE * tree(gradient, weight)
        table += step
        total.__iadd__(step.ravel()[at])

    for _ in range(ROUNDS):
        for at, table in zip(bins, model.tables):
            boost(at, table, shallow_tree)
    coarse = [b * PAIR_BINS // BINS for b in bins]
    left = labels - 1 / (1 + np.exp(-total))
    gains = {}
    for a in range(n):
        for b in range(a):
            at = coarse[a] * PAIR_BINS + coarse[b]
            sums, counts = np.bincount(at, left, PAIR_BINS ** 2), np.bincount(at, minlength=PAIR_BINS ** 2)
            gains[a, b] = float((sums ** 2 / (counts + 20.0)).sum())
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs]

    def grid_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
        cut = np.cumsum(gradient.sum(1))[:-1] ** 2 / (np.cumsum(weight.sum(1))[:-1] + 1.0)
        at = int(np.argmax(cut)) + 1
        return np.concatenate([np.tile(shallow_tree(gradient[part].sum(0), weight[part].sum(0), 1), (size, 1))
                               for part, size in ((slice(0, at), at), (slice(at, None), PAIR_BINS - at))])

    for _ in range(PAIR_ROUNDS):
        for (a, b), table in zip(model.pairs, model.pair_tables):
            boost(coarse[a] * PAIR_BINS + coarse[b], table, grid_tree)
    return model


def held_out(doc_id: str = "doc_id"):
    """A third of all ids, never used to fit."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def scored_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``copy`` and ``score`` (0 to 1) of every document. Labels are learnt from rows that aren't held out; null labels and
    labels of absent documents are ignored. Repeated rows are scored alike."""
    ensure_checkpoint_dir(docs.sparkSession)
    features = with_features(docs).checkpoint()
    known = labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality")
    rows = features.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED).toPandas()
    x = np.stack(rows["features"]) if len(rows) else np.empty((0, len(FEATURES)), np.float32)
    model = fit(x, rows["quality"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(2).flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(model.score(values))], names=["doc_id", "copy", "score"])

    return features.mapInArrow(score, "doc_id bigint, copy bigint, score double")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document."""
    return scored_texts(docs, labels).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""
    return without_texts(docs, scored_texts(docs, labels).where(F.col("score") < least))
