"""DuckDB over the raw tables, for comparing queries with their SQL."""

import os

import duckdb

RAW = ("catalog_books", "exchange_books", "reader_profiles", "reader_ratings")


def connect(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run(con, sql: str):
    return con.execute(sql).fetchall()
