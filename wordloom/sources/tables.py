"""Readers for the input tables, with declared schemas.

Every table is one Parquet dataset under a root folder: ``<root>/<name>.parquet``.
Reading with a declared schema lets Spark prune columns and push filters to the
scan; :func:`read_checked` additionally fails when a column is missing or has
another type than declared, which is what an import must do.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

#: declared schemas of the tables this library reads
SCHEMAS: dict[str, T.StructType] = {
    "prose_lines": _LINES,
    "palindrome_lines": _LINES,
    "number_lines": _LINES,
    "experiment": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("suite", T.StringType()),
        T.StructField("name", T.StringType()),
    ]),
    "experiment_run": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("experiment_id", T.LongType()),
        T.StructField("run", T.IntegerType()),
        T.StructField("time", T.LongType()),
        T.StructField("exit_code", T.IntegerType()),
    ]),
    "experiment_event": T.StructType([
        T.StructField("experiment_run_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("v_timestamp", T.TimestampType()),
        T.StructField("v_double", T.DoubleType()),
    ]),
    "generator_specs": T.StructType([
        T.StructField("spec_id", T.LongType()),
        T.StructField("tasks", T.IntegerType()),
        T.StructField("tuples_per_task", T.LongType()),
        T.StructField("dictionary_size", T.IntegerType()),
        T.StructField("distribution", T.StringType()),
        T.StructField("output_path", T.StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table by name; columns come in their declared order."""
    df = spark.read.parquet(table_path(root, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*schema.fieldNames())


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, schema: T.StructType, name: str = "table") -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is present
    with the declared type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_checked(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table and verify it against its declared schema."""
    df = spark.read.parquet(table_path(root, name))
    check_schema(df, SCHEMAS[name], name)
    return df.select(*SCHEMAS[name].fieldNames())


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a text file or folder as one ``line`` column (no line numbers)."""
    return spark.read.text(path).withColumnRenamed("value", "line")
