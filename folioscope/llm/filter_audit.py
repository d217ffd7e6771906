"""What each of several document filters adds to the others.

Filters overlap: what one removes, another might have removed as well. Every set
of filters is a coalition whose worth is the number of documents that it removes.
The potential of a coalition S is ``(worth(S) + sum(potential(S without i))) / |S|``;
what a filter removes on average over all orders (its Shapley value) is the
potential of all filters less the potential without that one. Differences between
coalitions tell what each step of any order removes.

Documents are first counted by which filters they fail, so that only
``2 ** len(filters)`` counts of each part leave the cluster's map side.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.sources.workspace import materialize

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT, SYMBOLS = 200, 50, 2, "[#$%&*|]"
#: Too short, repetitive, shouting, with symbols, and a copy of an earlier document.
FILTERS = "ABCDE"
COUNTS = ["docs", "good", "toxic"]
STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def failed_by_text(text: Column, words: Column) -> Column:
    """Which of the first four filters a text fails, as bits."""
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [n < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * n,
             100 * capitals > MAX_CAPITALS_PERCENT * F.length(text), text.rlike(SYMBOLS)]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each ``part`` (their source; null is empty) fail
    which filters: ``part``, ``failed`` (bits in the order of ``FILTERS``),
    ``docs``, and of these ``good`` and ``toxic`` ones by ``labels``.

    Null texts are empty. A copy is a document whose text one of a smaller
    ``doc_id`` has; rows without id are never copies, nor are rows that repeat
    the smallest id. A document labelled more than once is good, or toxic, if
    any of its labels says so.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"),
                       F.array_remove(F.split(text, SPACE), "").alias("words"))
    rows = materialize(rows.select(
        "doc_id", "part", failed_by_text(F.col("text"), F.col("words")).alias("failed"),
        F.unhex(F.sha2("text", 256)).alias("digest")), "filter-failures")
    copied = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    marks = labels.groupBy("doc_id").agg(*(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(m)
                                           for c, m in (("quality", "good"), ("toxic", "toxic"))))
    copy = F.when(F.col("doc_id") > F.col("first_id"), 1 << 4).otherwise(0)
    return (rows.join(copied, "digest", "left").join(marks, "doc_id", "left")
            .groupBy("part", (F.col("failed") + copy).alias("failed"))
            .agg(F.count("*").alias("docs"), *(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in ("good", "toxic"))))


def potentials(worth: np.ndarray) -> list[Fraction]:
    """The potential of every coalition, numbered by its bits, from its worth."""
    found = [Fraction(0)] * len(worth)
    for s in range(1, len(worth)):
        without = [s ^ (1 << i) for i in range(s.bit_length()) if s >> i & 1]
        found[s] = (int(worth[s]) + sum(found[w] for w in without)) / len(without)
    return found


def removal_steps(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row for each part, order of the filters and step of that order.

    ``counts`` is as from ``count_failures``, its bits in the order of the letters
    in ``filters``. ``kept`` documents pass this step, ``removed`` ones go here,
    ``redundant`` ones fail this step's filter but went earlier, ``unique_fails``
    fail no other filter. ``shapley`` is what the filter removes, summed over all
    orders. The work grows with the factorial of the number of filters.
    """
    every = (1 << len(filters)) - 1
    orders = list(permutations(range(len(filters))))

    def steps(part: str, rows: pd.DataFrame) -> Iterator[tuple]:
        counted = rows.groupby("failed")[COUNTS].sum().reindex(range(every + 1), fill_value=0).to_numpy()
        coalitions = np.arange(every + 1)
        removed = np.array([counted[coalitions & s != 0].sum(axis=0) for s in coalitions])
        total, potential = counted[:, 0].sum(), potentials(removed[:, 0])
        share = [int(factorial(len(filters)) * (potential[every] - potential[every ^ (1 << i)])) for i in range(len(filters))]
        for order in orders:
            name, before = "".join(filters[i] for i in order), 0
            for step, i in enumerate(order, 1):
                after = before | (1 << i)
                docs, good, toxic = removed[after] - removed[before]
                yield (part, name, step, total - removed[after, 0], docs, removed[1 << i, 0] - docs,
                       counted[1 << i, 0], good, toxic, share[i])
                before = after

    def play(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(steps(rows["part"].iloc[0], rows), columns=[c.split()[0] for c in STEPS.split(", ")])

    return counts.groupBy("part").applyInPandas(play, STEPS)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How five common document filters interact, for each source. Empty tables
    give no rows."""
    return removal_steps(count_failures(docs, labels))
