"""Edge cases of the column rules, on small rows built here."""

import random

import pytest
from pyspark.sql import functions as F

from folioscope.functions import (
    age_group, book_category, book_key, canonical_publisher, clean_isbn, engagement_score,
    extract_country, isbn_stem, null_outside, num, preferred_isbn, publication_year, to_count,
    uk_country_flag, uk_publisher_flag,
)


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,expected", [
    ("0-306-40615-2", "0306406152"),
    ("0 8044 2957 x", "080442957X"),
    ("abcdefghij", "ABCDEFGHIJ"),
    ("306406152", None),
    ("", None),
    (None, None),
    ("978-0-306-40615-7", "9780306406157"),
    ('"0306406152"', "0306406152"),
])
def test_clean_isbn(spark, raw, expected):
    assert one(spark, clean_isbn, raw) == expected


def test_preferred_isbn(spark):
    df = spark.createDataFrame(
        [("978-0-306-40615-7", "0306406152"), ("123", "0306406152")], "isbn13 string, isbn string"
    )
    got = [r[0] for r in df.select(preferred_isbn(clean_isbn("isbn13"), clean_isbn("isbn"))).collect()]
    assert got == ["9780306406157", "0306406152"]


@pytest.mark.parametrize("title,authors,expected", [
    ("The Cat's Hat!", "Ann Lee, Bo Wu", "COMP_THECATSHAT_ANNLEE"),
    ("Dune", "Ann Lee/Bo Wu", "COMP_DUNE_ANNLEEBOWU"),
    ("!!!", "Ann Lee", "COMP__ANNLEE"),
    ("  \t", "Ann Lee", None),
    ("Dune", None, None),
    ("A" * 40, "B" * 30, "COMP_" + "A" * 30 + "_" + "B" * 20),
    ("straße", "x", "COMP_STRASSE_X"),
])
def test_composite_key(spark, title, authors, expected):
    df = spark.createDataFrame([(title, authors)], "title string, authors string")
    got = df.select(book_key(F.lit(None).cast("string"), "title", "authors")).first()[0]
    assert got == expected


def test_key_prefers_isbn(spark):
    df = spark.createDataFrame([("Dune", "Ann")], "title string, authors string")
    assert df.select(book_key(F.lit("0306406152"), "title", "authors")).first()[0] == "0306406152"


@pytest.mark.parametrize("raw,expected", [
    ("4.1", 4.1), (" 3.5\t", 3.5), ("1e1", 10.0), ("-0.1", -0.1), ("oops", None), ("NaN", None),
    ("inf", None), ("Infinity", None), ("1,234", None), ("", None), (None, None), ("3d", None),
    ("1e400", None), (".5", 0.5), ("5.", 5.0), ("+2", 2.0),
])
def test_num(spark, raw, expected):
    assert one(spark, num, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("12.7", 12), ("x", 0), (None, 0), ("-3", -3), ("1,234", 0), ("9" * 30, 0), ("-12.7", -12),
])
def test_to_count(spark, raw, expected):
    assert one(spark, to_count, raw) == expected


@pytest.mark.parametrize("raw,expected", [("9", None), ("10", 10.0), ("2000", 2000.0), ("2001", None),
                                          ("12.0", 12.0), ("abc", None)])
def test_page_range(spark, raw, expected):
    assert one(spark, lambda c: null_outside(c, 10, 2000), raw) == expected


@pytest.mark.parametrize("raw,canonical,uk", [
    ("Penguin Random House", "PENGUIN", True),
    ("Sharper Press", "HARPERCOLLINS", True),
    ("RandomHouse", "RANDOM HOUSE", False),
    (" Canongate Books ", "Canongate Books", True),
    (" Hachette UK\t", "Hachette UK", True),
    (None, "Unknown", False),
    ("   ", None, False),
    ("bloomsbury publishing", "BLOOMSBURY", True),
    ("Small Press", "Small Press", False),
])
def test_publisher(spark, raw, canonical, uk):
    df = spark.createDataFrame([(raw,)], "p string").select(canonical_publisher("p").alias("c"))
    row = df.select("c", uk_publisher_flag("c").alias("uk")).first()
    assert (row["c"], row["uk"]) == (canonical, uk)


@pytest.mark.parametrize("raw,group", [
    ("9", "Unknown"), ("101", "Unknown"), (None, "Unknown"), ("NULL", "Unknown"),
    ("10", "18-25"), ("25", "18-25"), ("26", "26-35"), ("35", "26-35"), ("36", "36-50"),
    ("50", "36-50"), ("51", "51-65"), ("65", "51-65"), ("66", "66+"), ("100", "66+"), ("12.5", "18-25"),
])
def test_age_group(spark, raw, group):
    assert one(spark, lambda c: age_group(null_outside(c, 10, 100)), raw) == group


@pytest.mark.parametrize("location,country,uk", [
    ("leeds, yorkshire, england", "ENGLAND", True),
    ("belfast, northern ireland", "NORTHERN IRELAND", False),
    ("paris,", "", False),
    (None, "Unknown", False),
    ("cardiff, wales ", "WALES", True),
    ("london", "LONDON", False),
])
def test_country(spark, location, country, uk):
    df = spark.createDataFrame([(location,)], "l string").select(extract_country("l").alias("c"))
    row = df.select("c", uk_country_flag("c").alias("uk")).first()
    assert (row["c"], row["uk"]) == (country, uk)


@pytest.mark.parametrize("rating,reviews,category", [
    (4.0, 499, "Hidden Gem"), (4.0, 500, "Popular Favorite"), (2.99, 10, "Underperformer"),
    (3.0, 10, "Average"), (None, 10, "Average"),
])
def test_category(spark, rating, reviews, category):
    df = spark.createDataFrame([(rating, reviews)], "r double, n bigint")
    assert df.select(book_category("r", "n")).first()[0] == category


@pytest.mark.parametrize("reviews,expected", [(999, 12.0), (0, 0.0), (-1, None), (-3, None)])
def test_engagement(spark, reviews, expected):
    df = spark.createDataFrame([(4.0, reviews)], "r double, n bigint")
    got = df.select(engagement_score("r", "n")).first()[0]
    assert got == pytest.approx(expected) if expected is not None else got is None


@pytest.mark.parametrize("raw,year", [
    ("2/31/1990", None), ("2/29/2000", 2000), ("2/29/1900", None), ("12/1/1999", 1999),
    (" 1/5/2003 ", 2003), ("13/1/2000", None), ("1/1/99", None), (None, None), ("2000-01-01", None),
])
def test_publication_year(spark, raw, year):
    assert one(spark, publication_year, raw) == year


@pytest.mark.parametrize("isbn,stem", [("0306406152", "978030640615"), ("9780306406157", "978030640615"),
                                       (None, None)])
def test_stem(spark, isbn, stem):
    assert one(spark, isbn_stem, isbn) == stem


def test_counts_at_the_edge_of_their_range(spark):
    from folioscope.functions.numeric import to_count
    from folioscope.functions.scores import engagement_score

    texts = ["9223372036854775807", "9223372036854775808", "-9223372036854775808", "1e19", "12.7"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(to_count("t").alias("n"))
    assert [r.n for r in rows.collect()] == [2**63 - 1, 0, -(2**63), 0, 12]
    assert rows.select(engagement_score(F.lit(1.0), "n").alias("s")).first().s > 18


def test_missing_values_of_an_empty_table(spark):
    from folioscope.operators.profiling import null_counts

    assert null_counts({"none": spark.createDataFrame([], "a string, b int")}).count() == 0


def test_a_long_chain_is_one_cluster(spark):
    from folioscope.operators.clusters import linked_lines

    edges = [(i, f"t{i + j}") for i in range(1000) for j in (0, 1)]
    random.Random(1).shuffle(edges)
    assert {r.label for r in linked_lines(spark.createDataFrame(edges, "book_id long, token string")).collect()} == {0}
