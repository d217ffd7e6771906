"""Fuzzy title matching and duplicate clusters against brute force."""

import os
import random

import pytest
from pyspark.sql import functions as F

from folioscope.functions import first_author, norm_text
from folioscope.operators.clusters import catalog_duplicate_clusters, linked_lines
from folioscope.operators.community import clean_exchange_books
from folioscope.operators.fuzzy import fuzzy_title_match
from folioscope.plans import catalog_job
from folioscope.sources import tables
from tests.conftest import data_root


def brute_force_matches(books, exchange):
    """Every same-author pair scored, best kept per book - the quadratic
    definition the prefix filter must reproduce."""
    cat = books.where(F.col("title").isNotNull() & F.col("authors").isNotNull()).select(
        "book_key", norm_text(first_author("authors")).alias("author"), norm_text("title").alias("ctn"))
    ex = exchange.where(F.col("book_title").isNotNull() & F.col("book_author").isNotNull()).select(
        "isbn", "book_title", norm_text("book_author").alias("author"), norm_text("book_title").alias("etn"))
    pairs = cat.join(ex, "author").where(F.col("author") != "")
    longer = F.greatest(F.length("ctn"), F.length("etn"))
    scored = pairs.withColumn(
        "sim", F.when(longer == 0, 1.0).otherwise(1.0 - F.levenshtein("ctn", "etn") / longer)
    ).where("sim >= 0.85")
    best = scored.groupBy("book_key").agg(F.min(F.struct((-F.col("sim")).alias("n"), "isbn", "book_title")).alias("m"))
    return best.select("book_key", F.col("m.isbn").alias("exchange_isbn"),
                       F.col("m.book_title").alias("exchange_title"), (-F.col("m.n")).alias("similarity"))


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_fuzzy_matches_brute_force(spark, data):
    d = os.path.join(data_root(), data)
    books = catalog_job.books(spark, d)
    ex = clean_exchange_books(tables.exchange(spark, d))
    got = sorted(fuzzy_title_match(books, ex).collect())
    want = sorted(brute_force_matches(books, ex).collect())
    assert got == want


def test_fuzzy_small_cases(spark):
    # Made-up titles and authors for the test.
    books = spark.createDataFrame(
        [("k1", "The  Long Road Home", "Ann Lee/Bo Wu"), ("k2", "Short", "Ann Lee"), ("k3", "", "Cy Po"),
         ("k4", "Winter Tales", " ")],
        "book_key string, title string, authors string")
    ex = spark.createDataFrame(
        [("1111111111", "the long road home!", "ann  lee"), ("2222222222", "The Long Road Hom", "Ann Lee"),
         ("3333333333", "Shorts", "Ann Lee"), ("4444444444", "", "cy po"), ("5555555555", "Winter Tales", "")],
        "isbn string, book_title string, book_author string")
    got = {r["book_key"]: (r["exchange_isbn"], round(r["similarity"], 6)) for r in fuzzy_title_match(books, ex).collect()}
    assert got == {"k1": ("1111111111", round(1 - 1 / 19, 6)), "k3": ("4444444444", 1.0)}


def union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for node, token in edges:
        a, b = find(("n", node)), find(("t", token))
        if a != b:
            parent[max(a, b)] = min(a, b)
    comps = {}
    for node, _ in edges:
        comps.setdefault(find(("n", node)), set()).add(node)
    return {n: (min(c), len(c)) for c in comps.values() for n in c}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_clusters_match_union_find(spark, data):
    from folioscope.operators.catalog import catalog_keys
    from folioscope.operators.clusters import identifier_edges

    raw = tables.catalog(spark, os.path.join(data_root(), data))
    edges = [(r["book_id"], r["token"]) for r in identifier_edges(catalog_keys(raw)).collect()]
    want = union_find(edges)
    got = {r["book_id"]: (r["cluster_id"], r["cluster_size"]) for r in catalog_duplicate_clusters(raw).collect()}
    assert got == want
    keys = {r["book_id"]: r["book_key"] for r in catalog_keys(raw).where("book_key IS NOT NULL").collect()}
    by_key = {}
    for b, k in keys.items():
        by_key.setdefault(k, set()).add(got[b][0])
    assert all(len(v) == 1 for v in by_key.values())


def test_components_chain(spark):
    edges = spark.createDataFrame([(i, f"t{i // 2}") for i in range(1, 20)] + [(i, f"u{(i + 1) // 2}") for i in range(1, 20)],
                                  "book_id long, token string")
    labels = {r["book_id"]: r["label"] for r in linked_lines(edges).collect()}
    assert set(labels.values()) == {1}


def test_fuzzy_compares_few_titles_of_one_author(spark):
    """Titles of one author made up of few syllables: near copies are found, and hardly
    any other pair is compared."""
    from folioscope.operators.fuzzy import near_pairs

    rng = random.Random(5)
    syllables = ["dor", "quil", "mey", "ral", "thovok", "ani", "ber", "ul", "zu", "lis"]
    titles = sorted({" ".join("".join(rng.choices(syllables, k=3)) for _ in range(rng.randint(1, 6))) for _ in range(600)})

    def edited(title):
        for _ in range(rng.randint(1, 15 * len(title) // 100 or 1)):
            at = rng.randrange(len(title))
            title = title[:at] + rng.choice(["", "x", title[at] + "e"]) + title[at + 1:]
        return title

    rows = [(i, "a", t, edited(t)) for i, t in enumerate(titles)]
    df = spark.createDataFrame(rows, "id long, author string, c string, e string")
    catalog = df.select("author", F.col("id").alias("cid"), F.col("c").alias("tn"), F.length("c").cast("bigint").alias("n"))
    exchange = df.select("author", F.col("id").alias("eid"), F.col("e").alias("tn"), F.length("e").cast("bigint").alias("n"))
    longer = F.greatest(F.length("c.tn"), F.length("e.tn"))
    alike = catalog.alias("c").crossJoin(exchange.alias("e")).where(
        (F.levenshtein("c.tn", "e.tn") * 100 <= longer * 15) & (F.col("c.tn") != F.col("e.tn"))).select("cid", "eid")
    found = set(map(tuple, near_pairs(catalog, exchange).collect()))
    want = set(map(tuple, alike.collect()))
    assert len(want) > 400 and want <= found
    assert len(found) < len(titles) ** 2 / 50
