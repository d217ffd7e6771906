"""Duplicate clusters of catalog lines: connected components over shared
identifiers.

A line links to its cleaned ISBN-10, cleaned ISBN-13, book key and the stems of
both ISBNs. Every identifier then links its lines to the smallest of them, by a
grouped minimum with map-side combining, so an identifier shared by a large
share of lines does not land in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.functions import isbn_stem
from folioscope.operators.catalog import catalog_keys
from folioscope.operators.components import connected_components


def identifier_edges(keys: DataFrame) -> DataFrame:
    """(book_id, token) pairs for lines with a book key."""
    k = keys.where(F.col("book_key").isNotNull())
    tokens = F.array(
        F.concat(F.lit("i:"), F.col("isbn_clean")),
        F.concat(F.lit("j:"), F.col("isbn13_clean")),
        F.concat(F.lit("k:"), F.col("book_key")),
        F.concat(F.lit("s:"), isbn_stem("isbn_clean")),
        F.concat(F.lit("s:"), isbn_stem("isbn13_clean")),
    )
    return (
        k.select("book_id", F.explode(tokens).alias("token"))
        .where(F.col("token").isNotNull())
        .distinct()
    )


def linked_lines(edges: DataFrame, node: str = "book_id", token: str = "token") -> DataFrame:
    """(node, label) where label is the smallest node of its component."""
    least = edges.groupBy(token).agg(F.min(node).alias("least"))
    pairs = edges.join(least, token).select(F.col(node).alias("a"), F.col("least").alias("b"))
    labels = connected_components(pairs).withColumnRenamed("node", node)
    return edges.select(node).distinct().join(labels, node, "left").select(node, F.coalesce("label", node).alias("label"))


def catalog_duplicate_clusters(raw: DataFrame) -> DataFrame:
    """Per keyed catalog line: cluster_id (smallest book_id of its cluster)
    and cluster_size."""
    labels = linked_lines(identifier_edges(catalog_keys(raw)))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "book_id", F.col("label").alias("cluster_id"), "cluster_size"
    )
