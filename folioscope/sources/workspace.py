"""Shared work folders.

Jobs that materialize stage tables, checkpoints or stream state need a
folder every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``, and a session without one is an error. Local runs
may leave it out and use a folder under the session's warehouse directory.
"""

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

_FALLBACK = "_folioscope_work"


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared work folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/{_FALLBACK}"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/rdd")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run.

    Every run gets its own folder, so nothing written by an earlier run is
    overwritten or removed."""
    return f"{shared_root(spark)}/folioscope/{label}-{uuid.uuid4().hex[:12]}"


def standing_dir(spark: SparkSession, label: str, data_dir: str) -> str:
    """The shared folder of a job over the tables of ``data_dir``, the same for
    every run."""
    return f"{shared_root(spark)}/folioscope/{label}-{hashlib.sha256(data_dir.encode()).hexdigest()[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back.

    Cuts the lineage as a checkpoint does, so that later failures repeat only
    later work, but in compressed columns of which each reader takes its own."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
