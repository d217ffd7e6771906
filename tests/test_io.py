"""Delimited files, the CSV hand-off, stage tables and the pipeline."""

import os
import tempfile

import pytest

from folioscope.operators.profiling import profile_inputs
from folioscope.plans import catalog_job, master_job, pipeline
from folioscope.schemas import MASTER
from folioscope.sources.delimited import filled_fields, read_csv, scan_delimited, write_csv
from folioscope.sources.delivered import MissingColumns, import_files
from folioscope.sources.stage import MissingStageTable, current_output, publish_tables, read_stage, write_stage
from tests.conftest import assert_same_rows, data_root


def write_bytes(content: bytes) -> str:
    folder = tempfile.mkdtemp(prefix="folioscope-io-")
    with open(os.path.join(folder, "part.csv"), "wb") as fh:
        fh.write(content)
    return folder


def test_dirty_catalog_lines(spark):
    text = (
        ' isbn ,title,num_pages\n'
        '0306406152,"Plain, with comma",100\n'
        '0123456789,"He said ""hi""",NA\n'
        '0000000001,Too many,1,surplus\n'
        '0000000002,Too few\n'
        '0000000003,  padded\t,NULL\n'
        '0000000004,,N/A\n'
    ).encode("utf-8")
    rows = scan_delimited(spark, write_bytes(text)).collect()
    got = {r["isbn"]: r for r in rows}
    assert list(rows[0].asDict()) == ["isbn", "title", "num_pages"]
    assert set(got) == {"0306406152", "0123456789", "0000000002", "0000000003", "0000000004"}
    assert got["0306406152"]["title"] == "Plain, with comma"
    assert got["0123456789"]["title"] == 'He said "hi"' and got["0123456789"]["num_pages"] is None
    assert got["0000000002"]["num_pages"] is None
    assert got["0000000003"]["title"] == "  padded\t" and got["0000000003"]["num_pages"] is None
    assert got["0000000004"]["title"] is None


def test_surplus_lines_skipped_for_any_projection(spark):
    path = write_bytes(b"a,b\n1,2\n3,4,5\n6\n")
    df = scan_delimited(spark, path)
    assert df.select("a").count() == 2 and df.count() == 2


def test_latin1_legacy_file(spark):
    text = 'User-ID;Location;Age\n1;"espa\xf1a, m\xe1laga";"25"\n2;;NULL\n'.encode("latin-1")
    rows = scan_delimited(spark, write_bytes(text), sep=";", encoding="ISO-8859-1",
                          rename={"User-ID": "user_id", "Location": "location", "Age": "age"},
                          types={"user_id": "bigint"}).orderBy("user_id").collect()
    assert rows[0]["location"] == "españa, málaga" and rows[0]["user_id"] == 1
    assert rows[1]["location"] is None and rows[1]["age"] is None


def test_header_only_is_empty(spark):
    assert scan_delimited(spark, write_bytes(b"x,y\n")).count() == 0


def test_csv_round_trip_keeps_text(spark):
    # Made-up rows with commas, quotes, outer spaces, empty and non-ASCII text.
    rows = [("k1", "0306406152", ' "Quoted", title ', "Ann, Lee", 4.25, 10, None, "Pub", True, None, None, None,
             None, "Average", 1.5),
            ("k2", None, "", "éè 书", 0.0, 0, 12.0, None, False, 4.0, 12, 1.5, 0.1, "Hidden Gem", None)]
    df = spark.createDataFrame(rows, MASTER)
    path = os.path.join(tempfile.mkdtemp(prefix="folioscope-csv-"), "out")
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, MASTER)
    assert_same_rows(back.collect(), df.collect())


def test_write_report_csv_equals_master(spark):
    d = os.path.join(data_root(), "sf0.01")
    assert_same_rows(pipeline.write_report_csv(spark, d).collect(), master_job.master(spark, d).collect())


def test_stage_reload_rules(spark):
    root = tempfile.mkdtemp(prefix="folioscope-stage-")
    with pytest.raises(MissingStageTable):
        read_stage(spark, root, "master", required=True)
    empty = read_stage(spark, root, "community_ratings", required=False)
    assert empty.count() == 0 and "bc_rating_avg" in empty.columns
    written = write_stage(empty, root, "community_ratings")
    assert written.count() == 0 and read_stage(spark, root, "community_ratings").count() == 0


def test_publish_tables_registers_views(spark):
    root = tempfile.mkdtemp(prefix="folioscope-publish-")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    counts = {r["table_name"]: r["row_count"] for r in publish_tables({"tiny_t": df, "empty_t": df.limit(0)}, root).collect()}
    assert counts == {"tiny_t": 2, "empty_t": 0}
    assert spark.sql("SELECT count(*) FROM tiny_t").first()[0] == 2
    assert spark.sql("SELECT count(*) FROM empty_t").first()[0] == 0


def test_pipeline_counts_and_failure(spark):
    d = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="folioscope-run-")
    counts = {r["output_name"]: r["row_count"] for r in pipeline.run_pipeline(spark, d, out).collect()}
    assert counts["master"] == master_job.master(spark, d).count()
    assert set(counts) == set(pipeline.OUTPUTS)
    broken = tempfile.mkdtemp(prefix="folioscope-broken-")
    for name in ("catalog_books", "exchange_books", "reader_profiles"):
        os.symlink(os.path.join(d, f"{name}.parquet"), os.path.join(broken, f"{name}.parquet"))
    with pytest.raises(pipeline.StageFailed) as err:
        pipeline.run_pipeline(spark, broken, out)
    assert err.value.stage == "profile_inputs"
    assert not os.listdir(os.path.join(out, "attempts")) or len(os.listdir(os.path.join(out, "attempts"))) == 1
    again = {r["output_name"]: r["row_count"] for r in spark.read.parquet(os.path.join(out, "manifest")).collect()}
    assert again == counts


def test_delivered_files_reach_the_extract(spark):
    # Made-up deliveries: twelve readers rate one book, whose title has a line break.
    readers = range(1, 13)
    files = {
        "catalog_books": b'bookID,title,authors,average_rating,isbn,isbn13,language_code,num_pages,ratings_count,'
                         b'text_reviews_count,publication_date,publisher\n'
                         b'1,"Two\nlines",Ann Lee,4.5,0306406152,9780306406157,eng,100,50,5,1/1/2000,Penguin\n',
        "exchange_books": b'ISBN;Book-Title\n0306406152;"Two lines"\n',
        "reader_profiles": "User-ID;Location;Age\n".encode() + b"".join(b'%d;"leeds, united kingdom";30\n' % i for i in readers),
        "reader_ratings": b"User-ID;ISBN;Book-Rating\n" + b"".join(b"%d;9780306406157;8\n" % i for i in readers),
    }
    data, out = (tempfile.mkdtemp(prefix="folioscope-delivered-") for _ in range(2))
    import_files(spark, {name: write_bytes(content) for name, content in files.items()}, data)
    for _ in range(2):  # the second run replaces the first
        pipeline.run_pipeline(spark, data, out)
    assert len(os.listdir(os.path.join(out, "attempts"))) == 2
    book = current_output(spark, out, "master").first()
    assert (book.title, book.bc_rating_count) == ("Two\nlines", 12)
    attempt = os.path.dirname(current_output(spark, out, "master").inputFiles()[0].removeprefix("file://")) + "/.."
    extract = spark.read.csv(f"{attempt}/bi_extract_csv", header=True, multiLine=True, escape='"')
    assert extract.count() == 1
    for header, lacking in ((b"User-ID;ISBN", "Book-Rating"), (b"User-ID;Book-Rating", "ISBN")):
        with pytest.raises(MissingColumns, match=lacking):
            import_files(spark, {"reader_ratings": write_bytes(header + b"\n1;2\n")}, data)


def test_csv_fields_are_counted_as_read_back(spark):
    # made-up values: a line break, white space alone, an empty text and a null
    rows = spark.createDataFrame([("a\n\"b\",c", None), (" ", "x"), ("", "y")], "first string, second string")
    for df, want in ((rows, [(1, "first", 3, 2), (2, "second", 3, 2)]), (rows.where("false"), [(1, "first", 0, 0), (2, "second", 0, 0)])):
        path = tempfile.mkdtemp(prefix="folioscope-io-")
        write_csv(df, path)
        assert sorted(map(tuple, filled_fields(spark, path).collect())) == want


def test_master_from_files_in_any_column_order(spark):
    # made-up deliveries: padded header names, no isbn13 column, a missing title
    catalog = b" isbn ,average_rating,bookID,authors,title,publisher,ratings_count\n0306406152,4,1,Ann,N/A,NULL,5\n"
    ratings = b"Book-Rating; ISBN \n" + b"8;0306406152\n" * 12
    book, = master_job.build_master_from_files(spark, {"catalog_books": write_bytes(catalog), "reader_ratings": write_bytes(ratings)}).collect()
    assert (book.book_key, book.title, book.publisher, book.bc_rating_count) == ("0306406152", None, "Unknown", 12)


def test_the_first_line_of_a_book_counts_whatever_its_id(spark):
    # made-up delivery: ids don't rise along the file, one isn't a number
    lines = [b"9,First,Ann,4,0306406152", b"2,Second,Ann,3,0306406152", b"x,Other,Ben,5,0123456789", b"x,Late,Ben,5,0123456789"]
    catalog = write_bytes(b"\n".join([b"bookID,title,authors,average_rating,isbn", *lines]))
    data = tempfile.mkdtemp(prefix="folioscope-order-")
    import_files(spark, {"catalog_books": catalog}, data)
    for books in (catalog_job.books(spark, data), catalog_job.clean_catalog(spark, data)):
        assert sorted(r.title for r in books.collect()) == ["First", "Other"]
    assert catalog_job.catalog_rejects(spark, data).count() == 2


def test_columns_are_profiled_one_by_one(spark, capsys):
    rows = spark.createDataFrame([(1, "a"), (1, None), (None, "b"), (2, "b ")], "n long, s string")
    profile = profile_inputs({"t": rows})
    assert sorted(map(tuple, profile.collect())) == [("t", "n", "bigint", 4, 1, 2), ("t", "s", "string", 4, 1, 3)]
    profile.explain()
    assert "Expand" not in capsys.readouterr().out
