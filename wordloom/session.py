"""Where jobs keep their outputs and checkpoints.

Everything lies below the shared folder that the cluster names in
``spark.checkpoint.dir``. A session without that setting uses a fixed folder
on Hadoop's default file system, which all executors of a cluster share.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

DEFAULT_ROOT = "/tmp/wordloom"


def shared_root(spark: SparkSession) -> str:
    """The folder for outputs and checkpoints, the same in every session."""
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        own = sc.getCheckpointDir()  # a sub-folder of what was set
        named = own.rstrip("/").rpartition("/")[0] if own else None
    if not named:
        store = sc._jsc.hadoopConfiguration().get("fs.defaultFS").rstrip("/")
        named = f"{store}{DEFAULT_ROOT}" if store != "file:" else f"file://{DEFAULT_ROOT}"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(named)
    return named.rstrip("/")


def output_dir(spark: SparkSession, name: str, source: str) -> str:
    """The lasting output folder of job ``name`` over the tables in ``source``:
    a rerun finds what the run before it left there."""
    key = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/wordloom-out/{name}/{key}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and cut its lineage, so a plan
    that reads it several times computes it once and a lost executor does
    not recompute it."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
