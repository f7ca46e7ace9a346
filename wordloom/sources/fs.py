"""Small file-system tasks done through the session's Hadoop file system, so
they work the same on local disk, HDFS or object stores."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is missing)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def replace_output(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Replace the output folder ``path`` by one that ``write`` fills.

    ``write`` gets a spare folder next to it (``_<name>.spare``, which Spark's
    readers pass over) and must overwrite what that holds. Only when it is done
    do the two change places, so a failed run leaves the old output as it was.
    The spare folder then keeps the output before this one. A swap that was cut
    short is settled by the next run.
    """
    fs, target = _fs_path(spark, path)
    beside = lambda kind: spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{target.getName()}.{kind}")
    spare, aside = beside("spare"), beside("aside")

    def move(source, destination) -> None:
        if not fs.rename(source, destination):
            raise OSError(f"cannot move {source} to {destination}")

    if fs.exists(aside):
        move(aside, spare if fs.exists(target) else target)
    write(spare.toString())
    replaced = fs.exists(target)
    if replaced:
        move(target, aside)
    move(spare, target)
    if replaced:
        move(aside, spare)
