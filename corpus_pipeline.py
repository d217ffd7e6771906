"""Prepares documents for language-model training, in stages.

Each stage takes the session, the documents that the stage before kept, and the
folder of the corpus tables. Between stages the documents are written as Parquet
and read again, so a lost executor never costs more than one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from folioscope.llm import corpus_jobs, ngram_join, packing, quality, suffix_dedup
from folioscope.sources.tables import table_path
from folioscope.sources.workspace import new_run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return quality.keep_good(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80% of five-word shingles."""
    return ngram_join.keep_first_of_group(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document, or place, already has."""
    return suffix_dedup.keep_first_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the documents' tokens in training sequences."""
    return packing.pack(docs, corpus_jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("suffix-array dedup", remove_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the last one's result."""
    out = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
