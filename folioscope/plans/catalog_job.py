"""Catalog cleaning job and catalog-level queries."""

from pyspark.sql import DataFrame, SparkSession

from folioscope.operators import catalog as ops
from folioscope.operators.clusters import catalog_duplicate_clusters as _clusters
from folioscope.operators.community import clean_exchange_books as _clean_exchange
from folioscope.operators.fuzzy import fuzzy_title_match as _fuzzy
from folioscope.operators.sketches import approx_quantiles as _approx_quantiles
from folioscope.operators.reports import publication_year_rollup as _year_rollup
from folioscope.operators.profiling import preview
from folioscope.sources import tables
from folioscope.sources.stage import write_stage
from folioscope.sources.workspace import new_run_dir


def run_catalog_job(spark: SparkSession, data_dir: str, out_dir: str, quarantine: bool = True) -> dict:
    """Raw catalog -> ``books`` stage table, audit and (unless
    ``quarantine`` is false) the reject quarantine, written under
    ``out_dir``. Every line is annotated once - keys, typed fields, drop
    rules, kept flag - and the three outputs are cut from that one pass.
    Returns the written tables read back."""
    raw = tables.catalog(spark, data_dir)
    ann = ops.annotate_catalog(raw).persist()
    out = {"books": write_stage(ops.books_from_annotated(ann), out_dir, "books")}
    if quarantine:
        out["catalog_rejects"] = write_stage(ops.catalog_rejects(raw, ann), out_dir, "catalog_rejects")
    out["catalog_audit"] = write_stage(ops.catalog_audit(raw, ann), out_dir, "catalog_audit")
    ann.unpersist()
    return out


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated, typed books table, as written by the catalog job."""
    return run_catalog_job(spark, data_dir, new_run_dir(spark, "clean_catalog"), quarantine=False)["books"]


def books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The books table as a lazy plan, for queries that build on it."""
    return ops.clean_catalog(tables.catalog(spark, data_dir))


def catalog_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.catalog_keys(tables.catalog(spark, data_dir))


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.catalog_audit(tables.catalog(spark, data_dir))


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected catalog lines, written to a quarantine table and read back."""
    out = new_run_dir(spark, "catalog_rejects")
    return write_stage(ops.catalog_rejects(tables.catalog(spark, data_dir)), out, "catalog_rejects")


def publisher_canonical_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.publisher_canonical_map(tables.catalog(spark, data_dir))


def distinct_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_publishers(tables.catalog(spark, data_dir))


def publication_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _year_rollup(books(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(tables.catalog(spark, data_dir), "book_id", 3)


def catalog_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clusters(tables.catalog(spark, data_dir))


def fuzzy_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fuzzy(books(spark, data_dir), _clean_exchange(tables.exchange(spark, data_dir)))


def approx_review_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _approx_quantiles(books(spark, data_dir), "goodreads_review_count")
