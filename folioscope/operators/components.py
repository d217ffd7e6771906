"""Connected components of a graph given as a table of edges.

Edges are rewired until every node points at the smallest node it can reach.
Two steps alternate: each node hands its larger neighbours to the smallest
neighbour it has, then its smaller ones. Both keep connectivity, and the number
of rounds grows with the logarithm of the longest chain. Each step is a grouped
minimum with partial aggregation and a join, so a node with very many edges is
never gathered in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.sources.workspace import ensure_checkpoint_dir


def _rewired(edges: DataFrame, larger: bool) -> DataFrame:
    """``edges`` hold ``(high, low)``. Neighbours larger than a node, or else the
    node and its smaller ones, are joined to the smallest neighbour."""
    if larger:
        both = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
        least = both.groupBy("low").agg(F.least(F.min("high"), F.col("low")).alias("least"))
        joined = edges.join(least, "low").select("high", F.col("least").alias("low"))
    else:
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        joined = edges.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        joined = joined.unionByName(least.select("high", F.col("least").alias("low")))
    return joined.where(F.col("high") != F.col("low")).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, label)`` of every node of an edge to another node; the label is
    the smallest node it is connected with. Direction, repeats, nulls and loops
    of edges don't matter."""
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint()
    state = None
    while True:
        edges = _rewired(_rewired(edges, True), False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    labels = edges.select(F.col("high").alias("node"), F.col("low").alias("label"))
    return labels.unionByName(labels.select(F.col("label").alias("node"), "label").distinct())
