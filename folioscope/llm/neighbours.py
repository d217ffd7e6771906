"""Approximate nearest neighbours by largest inner product.

Equal vectors are indexed once, with their smallest ids. The distinct vectors
are dealt into shards of bounded size, and each shard gets a hierarchical
navigable small-world graph: every node is on the bottom layer and one in
``DEGREE`` of each layer on the next. A node's links are the near nodes that no
nearer link already covers, so they point in many directions. Layers are kept as
flat arrays of neighbour numbers. Blocks of queries walk each shard's graph from
the top with a beam of candidates, and the shards' best are merged.

Inner products are no distance, so while linking, vectors get one more
coordinate that makes all equally long; the nearest are then the same by either
measure.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.sources.workspace import ensure_checkpoint_dir

SHARD_ROWS, QUERY_ROWS = 8192, 1024
DEGREE, CANDIDATES, BEAM = 16, 40, 96


def link_layer(points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Neighbour numbers of a layer's nodes, ``2 * DEGREE`` each, -1 for none."""
    own, n = points[nodes], len(nodes)
    near = np.full((n, min(CANDIDATES, n - 1)), -1)
    for a in range(0, n, 512):
        likeness = own[a:a + 512] @ own.T
        likeness[np.arange(len(likeness)), np.arange(a, a + len(likeness))] = -np.inf
        if near.shape[1]:
            top = np.argpartition(-likeness, near.shape[1] - 1)[:, :near.shape[1]]
            order = np.argsort(-np.take_along_axis(likeness, top, 1), 1, kind="stable")
            near[a:a + 512] = np.take_along_axis(top, order, 1)
    kept = np.full((n, DEGREE), -1)
    count = np.zeros(n, int)
    for j in range(near.shape[1]):
        candidate = own[near[:, j]]
        to_node = (candidate * own).sum(1)
        covered = (np.einsum("nd,nkd->nk", candidate, own[kept]) > to_node[:, None]) & (kept >= 0)
        add = np.flatnonzero(~covered.any(1) & (count < DEGREE))
        kept[add, count[add]] = near[add, j]
        count[add] += 1
    a, b = np.repeat(np.arange(n), DEGREE), kept.ravel()
    a, b = a[b >= 0], b[b >= 0]
    pairs = np.unique(np.concatenate((a * n + b, b * n + a)))
    a, b = pairs // n, pairs % n
    order = np.lexsort((-(own[a] * own[b]).sum(1), a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    links = np.full((n, 2 * DEGREE), -1, np.int32)
    fits = place < 2 * DEGREE
    links[a[fits], place[fits]] = nodes[b[fits]]
    return links


def build_graph(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers from the top: their nodes' numbers and links."""
    norms = (vectors.astype(np.float64) ** 2).sum(1)
    last = np.sqrt(np.maximum(norms.max() - norms, 0))
    points = np.concatenate((vectors, last[:, None]), 1).astype(np.float32)
    order = np.random.default_rng(len(vectors)).permutation(len(vectors))
    layers, size = [], len(vectors)
    while size:
        nodes = np.sort(order[:size])
        layers.append((nodes, link_layer(points, nodes)))
        size = size // DEGREE if size > 2 * DEGREE else 0
    return layers[::-1]


def search_graph(vectors: np.ndarray, layers, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """Numbers of the nodes found near each query, -1 for none."""
    found = np.tile(layers[0][0][:beam], (len(queries), 1))
    row = np.arange(len(queries))[:, None]
    for nodes, links in layers:
        place = np.full(len(vectors) + 1, -1)
        place[nodes] = np.arange(len(nodes))
        seen = np.zeros((len(queries), len(vectors) + 1), bool)
        seen[:, -1] = True
        seen[row, found] = True
        score = np.where(found >= 0, np.einsum("qd,qkd->qk", queries, vectors[found]), -np.inf)
        walked = found < 0
        while not walked.all():
            best = np.argsort(np.where(walked, np.inf, -score), 1)[:, :4]
            fresh = ~np.take_along_axis(walked, best, 1)
            np.put_along_axis(walked, best, True, 1)
            at = np.where(fresh, place[np.take_along_axis(found, best, 1)], -1)
            new = np.where((at >= 0)[..., None], links[at], -1).reshape(len(queries), -1)
            new = np.sort(new, 1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[row, new]] = -1
            seen[row, new] = True
            gained = np.where(new >= 0, np.einsum("qd,qkd->qk", queries, vectors[new]), -np.inf)
            found, score = np.concatenate((found, new), 1), np.concatenate((score, gained), 1)
            walked = np.concatenate((walked, new < 0), 1)
            if found.shape[1] > beam:
                keep = np.argpartition(-score, beam - 1)[:, :beam]
                found, score, walked = (np.take_along_axis(x, keep, 1) for x in (found, score, walked))
    return found


def usable(vector: str):
    """Whether a vector has only finite components, not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def shard_graphs(rows: DataFrame, k: int) -> DataFrame:
    """One row per shard: its distinct vectors, the smallest ``k + 1`` ids of
    each, and the layers of its graph, all as flat arrays. Vectors of different
    lengths never share a shard."""
    first = Window.partitionBy("vector").orderBy("vec_id")
    ids = rows.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1)
    distinct = ids.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("size", F.size("vector"))
    ensure_checkpoint_dir(rows.sparkSession)
    distinct = distinct.checkpoint()
    shards = distinct.groupBy("size").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    dealt = distinct.join(F.broadcast(shards), "size").withColumn("shard", F.pmod(F.xxhash64("vector"), "shards"))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(group["vector"]).astype(np.float32)
        layers = build_graph(vectors)
        counts = group["ids"].map(len).to_numpy()
        return pd.DataFrame({
            "size": [vectors.shape[1]], "shard": [group["shard"].iloc[0]], "vectors": [vectors.tobytes()],
            "counts": [counts], "ids": [np.concatenate(group["ids"].to_list())],
            "nodes": [[x.astype(np.int32).tobytes() for x, _ in layers]], "links": [[x.tobytes() for _, x in layers]],
        })

    schema = "size int, shard bigint, vectors binary, counts array<int>, ids array<bigint>, nodes array<binary>, links array<binary>"
    return dealt.groupBy("size", "shard").applyInPandas(build, schema).checkpoint()


def nearest(rows: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of largest inner product with each query, never itself:
    ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; ties go to smaller
    ids. Both inputs have ``vec_id`` and ``vector``. Null, zero and non-finite
    vectors take no part; repeated rows of an id count once."""
    rows, queries = (x.where(usable("vector")).select("vec_id", "vector").distinct() for x in (rows, queries))
    graphs = shard_graphs(rows, k)
    blocks = queries.withColumn("size", F.size("vector")).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)))
    total = max(1, -(-queries.count() // QUERY_ROWS))
    blocks = blocks.withColumn("block", F.col("block") % total).groupBy("size", "block").agg(
        F.collect_list("vec_id").alias("query_ids"), F.flatten(F.collect_list("vector")).alias("queries"))
    shards = graphs.groupBy("size").agg(F.collect_list("shard").alias("shards"))
    asked = blocks.join(F.broadcast(shards), "size").withColumn("shard", F.explode("shards")).drop("shards")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples():
                vectors = np.frombuffer(r.vectors, np.float32).reshape(-1, r.size)
                layers = [(np.frombuffer(n, np.int32), np.frombuffer(x, np.int32).reshape(-1, 2 * DEGREE))
                          for n, x in zip(r.nodes, r.links)]
                ends, counts = np.cumsum(r.counts), np.asarray(r.counts)
                all_queries = np.asarray(r.queries, np.float32).reshape(-1, r.size)
                for a in range(0, len(all_queries), 128):
                    q = all_queries[a:a + 128]
                    found = search_graph(vectors, layers, q)
                    row, col = np.nonzero(found >= 0)
                    node = found[row, col]
                    score = (q[row].astype(np.float64) * vectors[node]).sum(1)
                    each = counts[node]
                    at = np.repeat(ends[node] - np.cumsum(each), each) + np.arange(each.sum())
                    out = pd.DataFrame({"query_id": np.repeat(np.asarray(r.query_ids)[a + row], each),
                                        "vec_id": np.asarray(r.ids)[at], "score": np.repeat(score, each)})
                    out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                    yield out.groupby("query_id").head(k)

    joined = asked.repartition("size", "shard", "block").join(graphs, ["size", "shard"])
    found = joined.mapInPandas(search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(embeddings: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """Searches all embeddings for the neighbours of those whose id is divisible
    by ``every``."""
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    return nearest(rows, rows.where(F.col("vec_id") % every == 0), k)
