"""Reader-adjusted ratings solve the penalised least squares exactly."""

import os

import numpy as np
import pytest

from folioscope.operators.adjusted import PENALTY, _dealt, reader_adjusted_ratings
from folioscope.operators.community import explicit_ratings
from folioscope.sources import tables
from folioscope.sources.tables import RATINGS_SCHEMA
from tests.conftest import data_root
from tests.fixtures import T0


def solved_directly(ratings) -> dict:
    """The same fit through one dense linear system over all books and readers."""
    rows = explicit_ratings(ratings).where("user_id is not null").select("isbn_clean", "user_id", "rating").collect()
    books, readers = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    at_book, at_reader = {b: i for i, b in enumerate(books)}, {u: len(books) + i for i, u in enumerate(readers)}
    mean = sum(r[2] for r in rows) / max(len(rows), 1)
    left, right = PENALTY * np.eye(len(books) + len(readers)), np.zeros(len(books) + len(readers))
    values = {}
    for isbn, user, rating in rows:
        i, u = at_book[isbn], at_reader[user]
        left[i, i] += 1
        left[u, u] += 1
        left[i, u] += 1
        left[u, i] += 1
        right[[i, u]] += rating - mean
        values.setdefault(isbn, []).append(rating)
    deviation = np.linalg.solve(left, right)
    return {b: (len(v), sum(v) / len(v) / 2, (mean + deviation[at_book[b]]) / 2) for b, v in values.items() if len(v) >= 10}


def check(ratings):
    got = {r[0]: tuple(r)[1:] for r in reader_adjusted_ratings(ratings).collect()}
    want = solved_directly(ratings)
    assert got.keys() == want.keys()
    for isbn, row in want.items():
        assert got[isbn] == pytest.approx(row, abs=1e-9)
    return got


def test_strict_readers_count_for_less(spark):
    # Both books get tens and fives; the second is read by people who give all else a 2.
    rows = [(u, "080442957X", 5, T0, T0) for u in range(12)] + [(u, "0306406152", 5, T0, T0) for u in range(20, 32)]
    rows += [(u, isbn, 9, T0, T0) for u in range(12) for isbn in ("1111111111", "2222222222")]
    rows += [(u, isbn, 2, T0, T0) for u in range(20, 32) for isbn in ("3333333333", "4444444444")]
    # Odd rows: a repeat, no reader, no ISBN, not explicit.
    rows += [rows[0], (None, "080442957X", 10, T0, T0), (3, None, 7, T0, T0), (3, "080442957X", 0, T0, T0)]
    got = check(spark.createDataFrame(rows, RATINGS_SCHEMA))
    assert got["080442957X"][1] == got["0306406152"][1] == 2.5
    assert got["080442957X"][2] < got["0306406152"][2]


def test_all_ratings_of_a_table(spark):
    check(tables.ratings(spark, os.path.join(data_root(), "sf0.001")))


def test_no_ratings(spark):
    assert reader_adjusted_ratings(spark.createDataFrame([], RATINGS_SCHEMA)).collect() == []


def test_dealt_ratings_stay_where_they_are(spark, capsys):
    cells = _dealt(spark.range(1000).selectExpr("id % 50 as book", "id as user_id"), "book").persist()
    numbers = spark.range(50).selectExpr("id as book", "id * 0.5 as step")
    cells.count()
    cells.join(numbers.hint("merge"), "book").explain()
    plan = capsys.readouterr().out
    before_cells = plan[:plan.index("InMemoryTableScan")]
    assert "Exchange" not in before_cells
    cells.unpersist()
