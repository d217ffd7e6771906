"""Small hand-made inputs with odd rows, in the raw table shapes."""

import datetime as dt

from folioscope.sources.tables import CATALOG_SCHEMA, EXCHANGE_SCHEMA, PROFILES_SCHEMA, RATINGS_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def catalog_row(book_id, title, authors, rating, isbn, isbn13, reviews, publisher, pages="300",
                date="1/2/2000", lang="eng"):
    return (book_id, title, authors, rating, isbn, isbn13, lang, pages, reviews, "0", date, publisher)


def small_catalog(spark):
    rows = [
        catalog_row(1, "Book A", "Ann Lee", "3.4", "080442957X", None, "99", "Small Press"),
        catalog_row(2, "Book B", "Bo Wu", "4.0", "1111111111", None, "999", "Penguin UK"),
        catalog_row(3, "Book C", "Cy Po", "4.5", "2222222222", None, "9", "Small Press"),
        catalog_row(4, "Book D", "Di Ka", "4.2", "0306406152", "9780306406157", "9", "Small Press"),
        # odd rows: a repeat of book A with another rating, a bad rating, no key
        catalog_row(5, "Book A again", "Ann Lee", "4.9", "0-8044-2957-x", None, "5", "Orion"),
        catalog_row(6, "Bad", "X", "oops", "3333333333", None, "5", "Orion"),
        catalog_row(7, None, "Nobody", "3.0", "bad", None, "5", "Orion"),
    ]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def ratings_for(isbn, values, user0=100, received=T0):
    return [(user0 + i, isbn, v, received, received + dt.timedelta(minutes=5)) for i, v in enumerate(values)]


def small_ratings(spark):
    ten = [7] * 5 + [9] * 5
    rows = ratings_for("080442957X", ten + [0]) + ratings_for("0306406152", ten + [0])
    rows += [(None, None, None, None, T0), (1, "123", 8, T0, T0), (2, "1111111111", -1, T0, T0)]
    return spark.createDataFrame(rows, RATINGS_SCHEMA)


def small_profiles(spark):
    rows = [(100, "leeds, yorkshire, england", "30"), (101, "paris,", "NULL"), (101, "lyon, france", "40"),
            (102, None, "230")]
    return spark.createDataFrame(rows, PROFILES_SCHEMA)


def small_exchange(spark):
    rows = [("080442957X", "Book A", "Ann Lee", "2000", "Small Press", None, None, None),
            ("bad", "Nothing", "Nobody", "0", None, None, None, None)]
    return spark.createDataFrame(rows, EXCHANGE_SCHEMA)
