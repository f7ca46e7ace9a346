"""Writers for job outputs: plain lines, word-count CSV lines, fixed-width
profile exports and versioned tables.

All writers are distributed Spark writes; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.sources.fs import replace_output


def write_lines(df: DataFrame, line: Column | str, path: str, compression: str = "none") -> None:
    """Write one text line per row. Earlier output is replaced once the new one
    is complete."""
    c = F.col(line) if isinstance(line, str) else line
    lines = df.select(c.alias("value"))
    replace_output(df.sparkSession, path, lambda folder: lines.write.mode("overwrite").text(folder, compression=compression))


def csv_pair_line(key: str, value: str) -> Column:
    """``key,value`` with no quoting; an empty key stays an empty field."""
    return F.concat(F.col(key), F.lit(","), F.col(value).cast("string"))


def tuple_pair_line(key: str, value: str) -> Column:
    """``(key,value)``, as a pair prints on the JVM."""
    return F.concat(F.lit("("), F.col(key), F.lit(","), F.col(value).cast("string"), F.lit(")"))


def read_csv_pairs(spark: SparkSession, path: str, key: str = "word",
                   value: str = "count") -> DataFrame:
    """Read ``key,value`` lines back; the value follows the last comma."""
    raw = spark.read.text(path)
    return raw.select(
        F.regexp_extract("value", "^(.*),([0-9]+)$", 1).alias(key),
        F.regexp_extract("value", "^(.*),([0-9]+)$", 2).cast("long").alias(value),
    )


def read_tuple_pairs(spark: SparkSession, path: str, key: str = "word",
                     value: str = "count") -> DataFrame:
    """Read ``(key,value)`` lines back."""
    raw = spark.read.text(path)
    pat = "^\\((.*),([0-9]+)\\)$"
    return raw.select(
        F.regexp_extract("value", pat, 1).alias(key),
        F.regexp_extract("value", pat, 2).cast("long").alias(value),
    )


def print_lines(df: DataFrame, line: Column) -> None:
    """Print one line per row; rows pass through the driver a partition at a time."""
    for row in df.select(line.alias("line")).toLocalIterator():
        print(row.line)


def write_sorted_per_key(df: DataFrame, line: Column, key: str, order: list[str],
                         path: str) -> None:
    """Write one folder per value of ``key`` with a single file, which holds
    that key's lines sorted by ``order``. Earlier output is replaced once the
    new one is complete.

    One file needs one writer, so a key's rows are sorted in one task (the
    sort spills to disk); different keys are written in parallel.
    """
    lines = df.repartition(key).sortWithinPartitions(key, *order).select(F.col(key), line.alias("value"))
    replace_output(df.sparkSession, path, lambda folder: lines.write.mode("overwrite").partitionBy(key).text(folder))
