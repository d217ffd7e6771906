"""Readers shared by hidden gems and other books."""

import random

from folioscope.operators.selection import gem_reader_overlap
from tests.test_plans import plan_text


def test_overlap_of_avid_and_other_readers(spark):
    # Made-up ratings: one reader of all books, some of many, and others of a few.
    rng = random.Random(5)
    books = [f"{i:010d}" for i in range(300)]
    gems = set(books[::3])
    read = {0: books} | {u: rng.sample(books, 60) for u in range(1, 80)} | {u: rng.sample(books, 5) for u in range(80, 300)}
    master = spark.createDataFrame([(b, b, 4.5, "Hidden Gem" if b in gems else "Standard") for b in books],
                                   "book_key string, isbn string, bc_rating double, book_category string")
    ratings = spark.createDataFrame([(u, b, 8) for u, own in read.items() for b in own] + [(0, books[0], 3), (None, books[1], 9)],
                                    "user_id long, isbn string, rating long")
    readers = {b: {u for u, own in read.items() if b in own} for b in books}
    expected = {(g, o): (n := len(readers[g] & readers[o]), n / len(readers[g] | readers[o]))
                for g in gems for o in books if g != o and readers[g] & readers[o]}

    found = gem_reader_overlap(master, ratings)
    rows = found.collect()
    assert len(rows) == len(expected)
    assert {(r.gem_key, r.other_key): (r.shared_readers, r.overlap) for r in rows} == expected
    # Pairs are returned where they are made: none is moved to be counted.
    moves = [line for line in plan_text(found).splitlines() if "hashpartitioning(" in line]
    assert moves and not any("gem_key" in line and "other_key" in line.split("hashpartitioning(")[1] for line in moves)


def test_overlap_without_readers(spark):
    master = spark.createDataFrame([("a", "0000000001", 4.5, "Hidden Gem")], "book_key string, isbn string, bc_rating double, book_category string")
    ratings = spark.createDataFrame([], "user_id long, isbn string, rating long")
    assert gem_reader_overlap(master, ratings).collect() == []
