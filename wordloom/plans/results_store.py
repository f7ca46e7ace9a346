"""Importing the experiment-results tables and merging re-inserted runs.

Stored tables are plain Parquet folders. A table is replaced only once the new
one is complete, so readers always see a whole table and a failed import or
merge leaves the previous one intact.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wordloom.plans.experiments import dedup_latest
from wordloom.sources.fs import exists, replace_output
from wordloom.sources.tables import SCHEMAS, read_checked


def import_results(spark: SparkSession, root: str, store_dir: str) -> DataFrame:
    """Read experiment, experiment_run and experiment_event with their
    declared schemas (failing on a missing column or a wrong type), store the
    first two as tables and the samples partitioned by metric name, replacing
    any earlier import. Returns the stored samples, as read back."""
    exp = read_checked(spark, root, "experiment")
    runs = read_checked(spark, root, "experiment_run")
    events = read_checked(spark, root, "experiment_event")
    store = lambda name, write: replace_output(spark, os.path.join(store_dir, name), write)
    store("experiment", lambda folder: exp.write.mode("overwrite").parquet(folder))
    store("experiment_run", lambda folder: runs.write.mode("overwrite").parquet(folder))
    # Rows of a metric meet in as many tasks as their volume asks for, so each metric gets few and even files.
    by_metric = events.hint("rebalance", "name")
    store("experiment_event", lambda folder: by_metric.write.mode("overwrite").partitionBy("name").parquet(folder))
    return read_samples(spark, store_dir)


def read_samples(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored samples with their declared columns; a filter on ``name``
    prunes whole metric folders."""
    schema = SCHEMAS["experiment_event"]
    return (spark.read.schema(schema).parquet(os.path.join(store_dir, "experiment_event"))
            .select(*schema.fieldNames()))


def upsert_runs(spark: SparkSession, incoming: DataFrame, table_dir: str) -> DataFrame:
    """Merge runs into the runs table keyed by (experiment_id, run), keeping
    the row with the greatest id per key. Returns the new table."""
    cols = SCHEMAS["experiment_run"].fieldNames()
    merged = incoming.select(*cols)
    if exists(spark, table_dir):
        merged = spark.read.parquet(table_dir).select(*cols).unionByName(merged)
    latest = dedup_latest(merged).select(*cols)
    replace_output(spark, table_dir, lambda folder: latest.write.mode("overwrite").parquet(folder))
    return spark.read.parquet(table_dir).select(*cols)


def audit_results(exp: DataFrame, runs: DataFrame, events: DataFrame) -> DataFrame:
    """``(finding, id)``: the experiments, runs and groups of samples that
    would distort the reports or drop out of them, one row per finding.

    Experiments: registered before under a smaller id, or without runs. Runs:
    of no experiment, inserted again under a greater id, failed, unfinished or
    without samples. Samples: of no run.
    """
    found = lambda finding, rows, column="id": rows.select(F.lit(finding).alias("finding"), F.col(column).alias("id"))
    first = exp.groupBy("suite", "name").agg(F.min("id").alias("first"))
    last = runs.groupBy("experiment_id", "run").agg(F.max("id").alias("last"))
    sampled = events.select(F.col("experiment_run_id").alias("id")).distinct()
    findings = [
        found("experiment_repeated", exp.join(first, ["suite", "name"]).where("id > first")),
        found("experiment_without_runs", exp.join(runs.select(F.col("experiment_id").alias("id")), "id", "left_anti")),
        found("run_without_experiment",
              runs.join(exp.select(F.col("id").alias("experiment_id")), "experiment_id", "left_anti")),
        found("run_superseded", runs.join(last, ["experiment_id", "run"]).where("id < last")),
        found("run_failed", runs.where("exit_code != 0")),
        found("run_unfinished", runs.where("time IS NULL")),
        found("run_unmonitored", runs.join(sampled, "id", "left_anti")),
        found("samples_without_run", sampled.join(runs, "id", "left_anti")),
    ]
    return reduce(DataFrame.unionByName, findings).distinct()


def repair_results(exp: DataFrame, runs: DataFrame, events: DataFrame, store_dir: str) -> DataFrame:
    """Write a results store that reports can trust, and return its runs with
    their suite, experiment and number of samples.

    Experiments that share suite and name become one, under the smallest id,
    and their runs follow. Runs of no experiment leave, and of those that share
    experiment and run number all but the greatest id. Samples of no remaining
    run leave, and all but one of equal (run, metric, host, instant).

    Each table lies in ``<table>/table=kept`` below ``store_dir`` and what left
    it, as it was, in ``<table>/table=set_aside/reason=<why>``. Nothing is lost:
    both together are the input. Earlier output is replaced.
    """
    first = exp.groupBy("suite", "name").agg(F.min("id").alias("first"))
    named = exp.join(first, ["suite", "name"])
    _store_parts(named.select(*exp.columns, F.when(F.col("id") > F.col("first"), "repeated_experiment").alias("reason")),
                 f"{store_dir}/experiment")

    moved = runs.join(named.select(F.col("id").alias("experiment_id"), "first"), "experiment_id", "left")
    last = moved.where("first IS NOT NULL").groupBy("first", "run").agg(F.max("id").alias("last"))
    why = F.when(F.col("first").isNull(), "unknown_experiment").when(F.col("id") < F.col("last"), "superseded_run")
    judged = moved.join(last, ["first", "run"], "left").withColumn("reason", why)
    # Runs that stay belong to the remaining experiment now; those that left are kept as they were.
    judged = judged.withColumn("experiment_id", F.when(F.col("reason").isNull(), F.col("first")).otherwise(F.col("experiment_id")))
    _store_parts(judged.select(*runs.columns, "reason"), f"{store_dir}/experiment_run")
    kept = read_repaired(runs.sparkSession, store_dir, "experiment_run")

    known = kept.select(F.col("id").alias("experiment_run_id"), F.lit(True).alias("known"))
    # Groups are as small as one sample and its copies.
    copy = F.row_number().over(Window.partitionBy("experiment_run_id", "name", "host", "v_timestamp").orderBy(F.desc("v_double")))
    why = F.when(F.col("known").isNull(), "no_such_run").when(F.col("copy") > 1, "repeated_sample")
    _store_parts(events.withColumn("copy", copy).join(known, "experiment_run_id", "left").select(*events.columns, why.alias("reason")),
                 f"{store_dir}/experiment_event")
    samples = read_repaired(runs.sparkSession, store_dir, "experiment_event").groupBy(
        F.col("experiment_run_id").alias("run_id")).agg(F.count(F.lit(1)).alias("samples"))

    names = read_repaired(runs.sparkSession, store_dir, "experiment").select(F.col("id").alias("experiment_id"), "suite", "name")
    return kept.withColumnRenamed("id", "run_id").join(names, "experiment_id").join(samples, "run_id", "left").select(
        "run_id", "experiment_id", "suite", "name", "run", "time", "exit_code", F.coalesce("samples", F.lit(0)).alias("samples"))


def _store_parts(rows: DataFrame, path: str) -> None:
    """Store rows without a ``reason`` apart from the others, in one pass."""
    table = F.when(F.col("reason").isNull(), F.lit("kept")).otherwise(F.lit("set_aside"))
    parts = rows.select("*", table.alias("table"))
    replace_output(rows.sparkSession, path, lambda folder: parts.write.mode("overwrite").partitionBy("table", "reason").parquet(folder))


def read_repaired(spark: SparkSession, store_dir: str, name: str, part: str = "kept") -> DataFrame:
    """A table written by :func:`repair_results`: what it kept or, with the
    ``reason``, what it ``set_aside``. Metrics keep their name."""
    schema, path = SCHEMAS[name], f"{store_dir}/{name}/table={part}"
    if part == "set_aside":
        schema = StructType([*schema.fields, StructField("reason", StringType())])
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames()) if exists(spark, path) else spark.createDataFrame([], schema)
