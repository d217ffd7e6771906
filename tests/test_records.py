"""Delimited files with quoted line breaks, read in many splits."""

import csv
import io
import random

import pytest

from folioscope.sources import records
from folioscope.sources.delimited import scan_delimited
from tests.test_io import write_bytes

PIECES = ["word", "two words", "", 'say "hi"', "line\nbreak", "a,b;c", "\n\n", "é書", '"', "end\r\nof line", "5\" disk"]


@pytest.fixture
def small_splits(spark):
    """Files are cut into splits of 700 bytes."""
    held = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    yield
    for k, v in held.items():
        spark.conf.set(k, v)


def written(rows, sep, encoding):
    out = io.StringIO()
    csv.writer(out, delimiter=sep, lineterminator="\n").writerows(rows)
    return out.getvalue().encode(encoding, "replace")


@pytest.mark.parametrize("sep, encoding", [(",", "UTF-8"), (";", "ISO-8859-1")])
def test_one_file_is_read_by_many_tasks_with_the_same_rows(spark, small_splits, sep, encoding):
    draw = random.Random(1)
    rows = [[str(i), *(draw.choice(PIECES).encode(encoding, "replace").decode(encoding) for _ in range(3))] for i in range(600)]
    path = write_bytes(written([["id", "a", "b", "c"], *rows], sep, encoding))
    got = scan_delimited(spark, path, sep, encoding, tokens=("-",), multiline=True, place="place").collect()
    assert sorted(([r.id, r.a or "", r.b or "", r.c or ""] for r in got), key=lambda r: int(r[0])) == rows
    assert [r.id for r in sorted(got, key=lambda r: r.place)] == [r[0] for r in rows]
    marked = records._marked_lines(spark, path, sep)
    assert marked.select("block").distinct().count() > 20 and marked.rdd.getNumPartitions() > 4


def test_a_value_longer_than_several_splits(spark, small_splits):
    long = "\n".join(f"line {i}, with text" for i in range(300))
    path = write_bytes(written([["id", "a"], ["1", long], ["2", "x"], ["3", long]], ",", "UTF-8"))
    assert sorted((r.id, r.a) for r in scan_delimited(spark, path, multiline=True).collect()) == [("1", long), ("2", "x"), ("3", long)]


def test_quotes_inside_plain_values_open_nothing(spark, small_splits):
    lines = [b'id,size,note'] + [b'%d,5" disk,"a\nb"\r' % i for i in range(100)] + [b'']
    rows = scan_delimited(spark, write_bytes(b"\n".join(lines)), multiline=True).collect()
    assert len(rows) == 100 and {(r["size"], r["note"]) for r in rows} == {('5" disk', "a\nb")}


def test_each_file_of_a_folder_has_its_header(spark):
    folder = write_bytes(b"a,b\n1,2\n")
    with open(f"{folder}/other.csv", "wb") as file:
        file.write(b'a,b\n\n3,"4\n5"\n')
    assert sorted((r.a, r.b) for r in scan_delimited(spark, folder, multiline=True).collect()) == [("1", "2"), ("3", "4\n5")]
