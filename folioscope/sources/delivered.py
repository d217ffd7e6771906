"""Raw tables from the delimited files that the sources deliver.

The catalog comes as comma-separated UTF-8, the exchange site's files as
``;``-separated ISO-8859-1. ``import_files`` writes them as the Parquet tables
that all jobs read. Catalog lines keep their place in the delivery, since the first
line of a book counts.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.sources.delimited import scan_delimited
from folioscope.sources.tables import FILE_ORDER, RAW_SCHEMAS, table_path


class MissingColumns(ValueError):
    """A delivered file lacks columns that the jobs can't do without."""


@dataclass(frozen=True)
class Layout:
    sep: str
    encoding: str
    names: dict[str, str]
    required: tuple[str, ...]


#: How each table is delivered, and its header names where they differ.
LAYOUTS = {
    "catalog_books": Layout(",", "UTF-8", {"bookID": "book_id"}, ("book_id", "title", "authors", "average_rating")),
    "exchange_books": Layout(";", "ISO-8859-1", {
        "ISBN": "isbn", "Book-Title": "book_title", "Book-Author": "book_author",
        "Year-Of-Publication": "year_of_publication", "Publisher": "publisher",
        "Image-URL-S": "image_url_s", "Image-URL-M": "image_url_m", "Image-URL-L": "image_url_l"}, ("isbn",)),
    "reader_profiles": Layout(";", "ISO-8859-1", {"User-ID": "user_id", "Location": "location", "Age": "age"}, ("user_id",)),
    "reader_ratings": Layout(";", "ISO-8859-1", {"User-ID": "user_id", "ISBN": "isbn", "Book-Rating": "rating"},
                             ("isbn", "rating")),
}


def read_delivered(spark: SparkSession, name: str, path: str) -> DataFrame:
    """The file or folder ``path`` as the raw table ``name``. Optional columns
    that it lacks are null; columns unknown to the table are left out."""
    layout, schema = LAYOUTS[name], RAW_SCHEMAS[name]
    rows = scan_delimited(spark, path, layout.sep, layout.encoding, rename=layout.names, multiline=True, place=FILE_ORDER.name,
                          types={f.name: f.dataType.simpleString() for f in schema if f.dataType.simpleString() != "string"})
    headers = {column: header for header, column in layout.names.items()}
    missing = [headers.get(c, c) for c in layout.required if c not in rows.columns]
    if missing:
        raise MissingColumns(f"{path} has no column for {', '.join(missing)} of {name}")
    columns = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    return rows.select(*columns, *([FILE_ORDER.name] if name == "catalog_books" else []))


def import_files(spark: SparkSession, files: dict[str, str], data_dir: str) -> None:
    """Write delivered files, given by table name, as raw tables in ``data_dir``.
    All headers are checked before anything is written, and tables that exist
    already are an error."""
    frames = {name: read_delivered(spark, name, path) for name, path in files.items()}
    for name, rows in frames.items():
        rows.write.parquet(table_path(data_dir, name))
