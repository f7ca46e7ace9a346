"""Reading the experiment-results tables straight from a SQL database.

The dimension tables are read in one task each (they hold a row per
experiment and per run). The sample table is split into ``partitions``
parallel range reads on the sample instant, with the bounds taken from the
database first, so each task pulls a slice of the rows over its own
connection, and a run with many samples is spread over all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.sources.tables import SCHEMAS


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None):
    r = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r


def read_results(spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 partitions: int = 8) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(experiment, experiment_run, experiment_event)`` from the database at
    ``url``, with the declared column names and types."""
    def table(name: str) -> DataFrame:
        return _reader(spark, url, properties).option("dbtable", name).load()

    exp = _conform(table("experiment"), "experiment")
    runs = _conform(table("experiment_run"), "experiment_run")
    # Range reads on the sample instant: a run holding a large share of the
    # samples spans many instants, so it is spread over all the reads.
    raw = (_reader(spark, url, properties)
           .option("query", 'SELECT MIN("v_timestamp") AS lo, '
                            'MAX("v_timestamp") AS hi FROM experiment_event')
           .load())
    fmt = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    bounds = raw.select(*[F.date_format(F.col(c).cast("timestamp"), fmt) for c in raw.columns]).collect()[0]
    lo, hi = bounds[0], bounds[1]
    reader = _reader(spark, url, properties).option("dbtable", "experiment_event")
    if lo is not None and hi is not None and hi > lo and partitions > 1:
        reader = (reader.option("partitionColumn", "v_timestamp")
                  .option("lowerBound", lo).option("upperBound", hi)
                  .option("numPartitions", str(partitions)))
    events = _conform(reader.load(), "experiment_event")
    return exp, runs, events


def _conform(df: DataFrame, name: str) -> DataFrame:
    """Columns matched case-insensitively and cast to the declared types."""
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name)
                       for f in SCHEMAS[name].fields])
