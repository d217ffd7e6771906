"""The operators applied to whole tables of a corpus folder.

Every job takes ``(spark, data_dir)`` and reads its Parquet tables there.
Tokenizer files are looked for in the folder that ``TOKENIZER_DIR`` names.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from folioscope.llm import (
    bpe, filter_audit, license_scan, neighbours, ngram_join, packing, quality, sharding, suffix_dedup, url_filter,
)
from folioscope.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that lie in a 200-byte string found elsewhere too."""
    return suffix_dedup.removal_report(_table(spark, data_dir, "documents"))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded texts."""
    return bpe.round_trip(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to allow, by rules and learnt path templates."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty equal shards of documents near in language, source and size."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return ngram_join.near_duplicates(_table(spark, data_dir, "documents"), words=4, percent=85)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from labelled ones."""
    return quality.score_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.search_embeddings(_table(spark, data_dir, "embeddings"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five common filters remove from each source, in every order."""
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names or holds."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))
