"""Structured Streaming versions of the text and monitoring jobs.

Every job reads a folder of Parquet files as a stream (files are taken in
name order, ``max_files`` per micro-batch), keeps its progress and operator
state in a durable checkpoint folder, and writes to a sink folder so that a
stop at any point followed by a restart neither loses nor repeats input:

* stateful aggregations keep their state in the checkpoint's state store;
* ``foreachBatch`` sinks replace whole folders and merge rows in a way that
  bears repeats, so a batch replayed after a failure changes nothing;
* file sinks (``append``) commit through the sink's own metadata log.

``run_*`` functions start the query with ``availableNow`` (process what is
there, then stop) and wait for it; ``read_*`` functions turn the sink folder
into the job's current answer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wordloom.operators.ranking import rows_at_max
from wordloom.plans.monitoring import CPU_USR, EVENT_COLUMNS
from wordloom.plans.palindromes import palindromes
from wordloom.plans.semordnilaps import reversal_class_counts, semordnilap_candidates
from wordloom.plans.wordcount import word_count
from wordloom.sources.fs import exists
from wordloom.sources.tables import SCHEMAS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def stream_source(spark: SparkSession, source_dir: str, schema: T.StructType,
                  max_files: int = 1) -> DataFrame:
    """A Parquet folder read as a stream, ``max_files`` files per batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .parquet(source_dir))


def _folding_writer(sink_dir: str, merge: Callable[[DataFrame], DataFrame], every: int = 16):
    """Writes micro-batches to ``sink_dir`` so that it stays small.

    Each batch replaces one of ``every`` - 1 change folders in turn; every
    ``every``-th batch instead merges these, itself and the table so far into a
    new table, which replaces the one before the last. With ``every=1`` the
    table is up to date after each batch. ``merge`` must give the same rows if
    some come twice: a replayed batch and folders already merged do no harm.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        turn, slot = divmod(batch_id, every)
        if slot == every - 1:
            earlier = [every - 1 + (turn + 1) % 2, *range(every - 1)]
            for path in (f"{sink_dir}/part={n}" for n in earlier):
                if exists(batch.sparkSession, path):
                    batch = batch.unionByName(batch.sparkSession.read.parquet(path))
            batch, slot = merge(batch), slot + turn % 2
        batch.write.mode("overwrite").parquet(f"{sink_dir}/part={slot}")
    return write


def _latest_counts(rows: DataFrame) -> DataFrame:
    """A word's latest total is its largest one."""
    return rows.groupBy("word").agg(F.max("count").alias("count"))


def _longest(rows: DataFrame) -> DataFrame:
    return rows_at_max(rows.select("line_id", "line", "length").distinct(), "length")


def _latest_members(rows: DataFrame) -> DataFrame:
    """The counted members of a class only grow."""
    return rows.groupBy("class_key").agg(F.max("members").alias("members"))


def _outer_bounds(rows: DataFrame) -> DataFrame:
    return rows.groupBy("experiment_run_id").agg(F.min("t_min").alias("t_min"), F.max("t_max").alias("t_max"))


def _run(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


# ---------------------------------------------------------------------------
# word count

def run_word_count(spark: SparkSession, source_dir: str, checkpoint_dir: str, sink_dir: str,
                   max_files: int = 1) -> StreamingQuery:
    """Streaming word count: running counts live in the state store; every
    batch writes the words it changed, with their new totals."""
    lines = stream_source(spark, source_dir, SCHEMAS["prose_lines"], max_files)
    counts = word_count(lines, keep_empty=True)
    q = (counts.writeStream.outputMode("update").foreachBatch(_folding_writer(sink_dir, _latest_counts))
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    return _run(q)


def read_word_count(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current ``(word, count)``."""
    if not exists(spark, sink_dir):
        return spark.createDataFrame([], "word string, count long")
    return _latest_counts(spark.read.parquet(sink_dir))


# ---------------------------------------------------------------------------
# longest palindromes

def run_longest_palindrome(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                           sink_dir: str, max_files: int = 1) -> StreamingQuery:
    """Each batch stores its own longest palindromic rows (ties kept); the
    current answer is the longest among all stored rows."""
    lines = stream_source(spark, source_dir, SCHEMAS["palindrome_lines"], max_files)

    store = _folding_writer(sink_dir, _longest)

    def write(batch: DataFrame, batch_id: int) -> None:
        store(_longest(palindromes(batch, keep=("line_id", "line"))), batch_id)

    q = (lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    return _run(q)


def read_longest_palindrome(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current ``(line_id, line, length)``: rows at the greatest stored length."""
    if not exists(spark, sink_dir):
        return spark.createDataFrame([], "line_id long, line string, length int")
    return _longest(spark.read.parquet(sink_dir))


# ---------------------------------------------------------------------------
# odd semordnilap count

def run_semordnilap_count(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                          sink_dir: str, max_files: int = 1) -> StreamingQuery:
    """Per reversal class the state store keeps whether its smaller and its
    larger member have been seen; each batch stores the classes it changed
    with their current number of counted members."""
    lines = stream_source(spark, source_dir, SCHEMAS["number_lines"], max_files)
    seen = reversal_class_counts(semordnilap_candidates(lines, "line"))
    is_self = F.col("class_key") == F.reverse(F.col("class_key"))
    members = (F.when(is_self, F.lit(1))
               .when((F.col("occ_lo") > 0) & (F.col("occ_hi") > 0), F.lit(2))
               .otherwise(F.lit(0)))

    store = _folding_writer(sink_dir, _latest_members)

    def write(batch: DataFrame, batch_id: int) -> None:
        store(batch.select("class_key", members.cast("long").alias("members")), batch_id)

    q = (seen.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    return _run(q)


def read_semordnilap_count(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current ``n``: members of every class at their latest (largest) value."""
    if not exists(spark, sink_dir):
        return spark.createDataFrame([(0,)], "n long")
    latest = _latest_members(spark.read.parquet(sink_dir))
    return latest.agg(F.coalesce(F.sum("members"), F.lit(0)).cast("long").alias("n"))


# ---------------------------------------------------------------------------
# monitor samples

def run_event_ingest(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                     table_dir: str, max_files: int = 1) -> StreamingQuery:
    """Append every new distinct sample to the stored sample table.

    Rows are equal if all five columns are. The state holds every row seen,
    since copies may come at any time, so it is kept on disk (RocksDB). The
    rows in it are not counted: that takes a second lookup for each new row.
    """
    events = stream_source(spark, source_dir, SCHEMAS["experiment_event"], max_files)
    fresh = events.dropDuplicates(list(EVENT_COLUMNS))
    writer = (fresh.writeStream.outputMode("append").format("parquet")
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
              .trigger(availableNow=True))
    before, counted = spark.conf.get(STATE_STORE), spark.conf.get(COUNT_STATE_ROWS, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    spark.conf.set(COUNT_STATE_ROWS, "false")
    try:
        q = writer.start()  # keeps the settings it is started with
    finally:
        spark.conf.set(STATE_STORE, before)
        if counted is None:
            spark.conf.unset(COUNT_STATE_ROWS)
        else:
            spark.conf.set(COUNT_STATE_ROWS, counted)
    return _run(q)


def read_event_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored sample table (only committed files are read)."""
    return spark.read.schema(SCHEMAS["experiment_event"]).parquet(table_dir).select(*EVENT_COLUMNS)


def run_cpu_minute_windows(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                           sink_dir: str, lateness: str = "7 hours",
                           max_files: int = 1) -> StreamingQuery:
    """One-minute event-time windows of user CPU per host, emitted once the
    watermark (greatest instant seen minus ``lateness``) passes their end;
    window state older than the watermark is dropped."""
    events = stream_source(spark, source_dir, SCHEMAS["experiment_event"], max_files)
    usr = events.where(F.col("name") == F.lit(CPU_USR)).withWatermark("v_timestamp", lateness)
    agg = usr.groupBy("host", F.window("v_timestamp", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("samples"), F.avg("v_double").alias("usr_avg"))
    out = agg.select("host", F.col("w.start").alias("window_start"), "samples", "usr_avg")
    q = _run(out.writeStream.outputMode("append").format("parquet").option("path", sink_dir)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    watermark = ((q.lastProgress or {}).get("eventTime") or {}).get("watermark")
    if watermark:  # none if nothing had arrived
        spark.createDataFrame([(watermark,)], "watermark string").write.mode("overwrite").parquet(_watermark_dir(sink_dir))
    return q


def _watermark_dir(sink_dir: str) -> str:
    """Where the watermark of the last run is kept, next to the sink."""
    return sink_dir.rstrip("/") + "-watermark"


def read_cpu_minute_windows(spark: SparkSession, sink_dir: str, source_dir: str) -> DataFrame:
    """Windows emitted as final, plus the windows still open when the input
    ended (their end is after the last watermark), aggregated from the
    source: no row of an open window was dropped, so this equals the state
    the stream holds for them."""
    schema = "host string, window_start timestamp, samples long, usr_avg double"
    done = (spark.read.schema(schema).parquet(sink_dir) if exists(spark, sink_dir)
            else spark.createDataFrame([], schema))
    src = spark.read.schema(SCHEMAS["experiment_event"]).parquet(source_dir)
    usr = src.where(F.col("name") == F.lit(CPU_USR)).withColumn(
        "window_start", F.date_trunc("minute", "v_timestamp"))
    if exists(spark, _watermark_dir(sink_dir)):
        wm = F.lit(spark.read.parquet(_watermark_dir(sink_dir)).first()[0]).cast("timestamp")
        # the first filter is a superset that reaches the Parquet scan
        usr = usr.where(F.col("v_timestamp") >= wm - F.expr("INTERVAL 1 MINUTE")).where(
            F.col("window_start") + F.expr("INTERVAL 1 MINUTE") > wm)
    open_w = usr.groupBy("host", "window_start").agg(
        F.count(F.lit(1)).alias("samples"), F.avg("v_double").alias("usr_avg"))
    # A run that was stopped may have emitted windows after the watermark was kept.
    return done.unionByName(open_w.join(done, ["host", "window_start"], "left_anti"))


def run_run_bounds(spark: SparkSession, source_dir: str, checkpoint_dir: str, sink_dir: str,
                   max_files: int = 1) -> StreamingQuery:
    """First and last user-CPU sample instant per run, updated as samples
    arrive: each batch is merged into the stored table, one row per run. That
    table is all there is to remember, so the stream keeps no state besides it."""
    events = stream_source(spark, source_dir, SCHEMAS["experiment_event"], max_files)
    instants = events.where(F.col("name") == F.lit(CPU_USR)).select(
        "experiment_run_id", F.col("v_timestamp").alias("t_min"), F.col("v_timestamp").alias("t_max"))
    q = (instants.writeStream.foreachBatch(_folding_writer(sink_dir, _outer_bounds, every=1))
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    return _run(q)


def read_run_bounds(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current ``(experiment_run_id, t_min, t_max)``."""
    if not exists(spark, sink_dir):
        return spark.createDataFrame([], "experiment_run_id long, t_min timestamp, t_max timestamp")
    return _outer_bounds(spark.read.parquet(sink_dir))
