"""Host-monitor samples: cleaning, per-run profiles and resource summaries.

``experiment_event`` is the large fact table (one row per run, host, metric
and instant); the run and experiment tables are small dimensions. Every plan
filters the metric names first (pushed into the Parquet scan), pairs two
metrics in one grouping by run, host and instant — fine-grained keys, so the
one run holding a tenth of all samples spreads over many tasks — and attaches
per-run origins from a per-run aggregate whose size is the number of runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.operators.ranking import sorted_distinct_list
from wordloom.session import materialize
from wordloom.sources.fs import exists, replace_output
from wordloom.sources.sinks import write_sorted_per_key
from wordloom.sources.tables import SCHEMAS

CPU_USR = "dstat_total_cpu_usage:usr"
CPU_SYS = "dstat_total_cpu_usage:sys"
CPU_IDL = "dstat_total_cpu_usage:idl"
CPU_WAI = "dstat_total_cpu_usage:wai"
DISK_READ = "dstat_dsk_total:read"
DISK_WRITE = "dstat_dsk_total:writ"
NET_SEND = "dstat_net_total:send"
NET_RECV = "dstat_net_total:recv"
MEM_USED = "dstat_memory_usage:used"
MEM_FREE = "dstat_memory_usage:free"

EVENT_COLUMNS = ("experiment_run_id", "name", "host", "v_timestamp", "v_double")
EVENT_KEY = ("experiment_run_id", "name", "host", "v_timestamp")


def run_dims(exp: DataFrame, runs: DataFrame) -> DataFrame:
    """``(run_id, suite, name, run)`` for runs whose experiment exists."""
    e = exp.select(F.col("id").alias("__eid"), "suite", "name")
    r = runs.select(F.col("id").alias("run_id"), F.col("experiment_id").alias("__eid"), "run")
    return r.join(e, "__eid").select("run_id", "suite", "name", "run")


def gathered(samples: DataFrame, *keys: str) -> DataFrame:
    """``samples`` with equal ``keys`` in one task, dealt out evenly.

    For groupings that fold few rows. Grouped as they are read, the samples of a
    whole part of a file would stay in one task's memory, and compressed files
    pack tens of millions into a part. The number of tasks is given, since Spark
    would join them by the compressed size of their rows.
    """
    return samples.repartition(int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def join_runs_events(exp: DataFrame, runs: DataFrame, events: DataFrame,
                     metrics: tuple[str, ...] | None = None) -> DataFrame:
    """Every sample of a known run with its suite, experiment and run number:
    ``run_id, suite, name, run, host, metric, v_timestamp, v_double``."""
    ev = events
    if metrics is not None:
        ev = ev.where(F.col("name").isin(*metrics))
    ev = ev.select(F.col("experiment_run_id").alias("run_id"), "host",
                   F.col("name").alias("metric"), "v_timestamp", "v_double")
    return ev.join(F.broadcast(run_dims(exp, runs)), "run_id").select(
        "run_id", "suite", "name", "run", "host", "metric", "v_timestamp", "v_double")


def elapsed_seconds(ts: Column, origin: Column) -> Column:
    """Seconds between two instants, each cut to whole epoch milliseconds."""
    return (F.unix_millis(ts) - F.unix_millis(origin)) / F.lit(1000.0)


def metric_bounds(exp: DataFrame, runs: DataFrame, events: DataFrame,
                  metric: str = CPU_USR) -> DataFrame:
    """``(run_id, suite, name, run, t_min, t_max)``: first and last sample of
    one metric in each known run, over all hosts."""
    ev = events.where(F.col("name") == F.lit(metric)).groupBy(
        F.col("experiment_run_id").alias("run_id")).agg(
        F.min("v_timestamp").alias("t_min"), F.max("v_timestamp").alias("t_max"))
    return ev.join(run_dims(exp, runs), "run_id").select(
        "run_id", "suite", "name", "run", "t_min", "t_max")


def align_metrics(exp: DataFrame, runs: DataFrame, events: DataFrame,
                  a: str, b: str) -> DataFrame:
    """Pair metric ``a`` with metric ``b`` on run, host and exact instant.

    Output: ``run_id, suite, name, run, host, time, elapsed_s, a, b`` where
    elapsed_s counts from the run's earliest ``a`` sample on any host (taken
    before pairing). Repeated samples multiply; unpaired samples drop; null
    values read as 0.0.
    """
    dims = F.broadcast(run_dims(exp, runs))  # joined by run, the samples of a long one would meet in one task
    sample = F.struct((F.col("name") == a).alias("is_a"), (F.col("name") == b).alias("is_b"),
                      F.coalesce(F.col("v_double"), F.lit(0.0)).alias("v"))
    samples = events.where(F.col("name").isin(a, b)).select(
        F.col("experiment_run_id").alias("run_id"), "host", "v_timestamp", sample.alias("sample"))
    # Both metrics of an instant meet in one group. The origins read the same
    # column of the same groups, so Spark scans and shuffles the samples once.
    known = samples.join(F.broadcast(dims.select("run_id")), "run_id", "left_semi")
    instants = gathered(known, "run_id", "host", "v_timestamp").groupBy("run_id", "host", "v_timestamp").agg(
        F.collect_list("sample").alias("samples"))
    t0 = instants.where(F.exists("samples", lambda s: s["is_a"])).groupBy("run_id").agg(F.min("v_timestamp").alias("__t0"))
    of = lambda metric: F.transform(F.filter("samples", lambda s: s[metric]), lambda s: s["v"])
    pairs = instants.select("run_id", "host", "v_timestamp", F.explode(of("is_a")).alias("a"), of("is_b").alias("b")).withColumn(
        "b", F.explode("b"))
    return (pairs.join(F.broadcast(t0), "run_id").join(dims, "run_id")
            .select("run_id", "suite", "name", "run", "host",
                    F.col("v_timestamp").alias("time"),
                    elapsed_seconds(F.col("v_timestamp"), F.col("__t0")).alias("elapsed_s"), "a", "b"))


def cpu_profile(exp: DataFrame, runs: DataFrame, events: DataFrame) -> DataFrame:
    """User and system CPU as fractions and their sum, per run, host and
    instant: ``run_id, suite, name, run, host, elapsed_s, usr, sys, total``."""
    p = align_metrics(exp, runs, events, CPU_USR, CPU_SYS)
    usr = F.col("a") / F.lit(100.0)
    sys = F.col("b") / F.lit(100.0)
    return p.select("run_id", "suite", "name", "run", "host", "elapsed_s",
                    usr.alias("usr"), sys.alias("sys"), (usr + sys).alias("total"))


def disk_profile(exp: DataFrame, runs: DataFrame, events: DataFrame) -> DataFrame:
    """Disk read and write rates, unscaled: ``..., host, elapsed_s, read, write``."""
    p = align_metrics(exp, runs, events, DISK_READ, DISK_WRITE)
    return p.select("run_id", "suite", "name", "run", "host", "elapsed_s",
                    F.col("a").alias("read"), F.col("b").alias("write"))


def network_profile(exp: DataFrame, runs: DataFrame, events: DataFrame) -> DataFrame:
    """Network traffic in whole kB (rounded half up, then summed):
    ``..., host, elapsed_s, send_kb, recv_kb, total_kb``."""
    p = align_metrics(exp, runs, events, NET_SEND, NET_RECV)
    send = F.round(F.col("a") / F.lit(1000.0)).cast("long")
    recv = F.round(F.col("b") / F.lit(1000.0)).cast("long")
    return p.select("run_id", "suite", "name", "run", "host", "elapsed_s",
                    send.alias("send_kb"), recv.alias("recv_kb"),
                    (send + recv).alias("total_kb"))


#: fixed-width line layouts of the profile exports
CPU_LINE = ("%-30s%-10.3f%-10.4f%-10.4f", ("host", "elapsed_s", "usr", "sys"))
DISK_LINE = ("%-30s%-10.3f%-15.3f%-15.3f", ("host", "elapsed_s", "read", "write"))
NETWORK_LINE = ("%-30s%-10.3f%-10d%-10d", ("host", "elapsed_s", "send_kb", "recv_kb"))


def export_profile(profile: DataFrame, layout: tuple[str, tuple[str, ...]], path: str) -> None:
    """Write one fixed-width export per run below ``path`` (``run_id=<id>/``),
    lines sorted by host and elapsed time; the export is replaced on rerun."""
    fmt, cols = layout
    line = F.format_string(fmt, *[F.col(c) for c in cols])
    write_sorted_per_key(profile, line, "run_id", ["host", "elapsed_s"], path)


def plot_run(exp: DataFrame, runs: DataFrame, events: DataFrame, path: str) -> DataFrame:
    """The CPU, disk and network series of the given runs in one table:
    ``run_id, plot, host, elapsed_s, first, second, total``.

    Below ``path``, each plot has a folder with one data file per run, in the
    layout of that plot's export, and ``axes`` holds the hosts and the time span
    of each plot. Earlier files are replaced.
    """
    plots = {"cpu": (cpu_profile, CPU_LINE, "total"), "disk": (disk_profile, DISK_LINE, None),
             "network": (network_profile, NETWORK_LINE, "total_kb")}
    chosen = run_dims(exp, runs).select(F.col("run_id").alias("experiment_run_id"))
    samples = events.join(F.broadcast(chosen), "experiment_run_id", "left_semi")
    series = []
    for plot, (profile_of, layout, total) in plots.items():
        profile = materialize(profile_of(exp, runs, samples))
        export_profile(profile, layout, f"{path}/{plot}")
        values = [F.col(c) for c in layout[1][2:]] + [F.col(total) if total else F.lit(None)]
        series.append(profile.select("run_id", F.lit(plot).alias("plot"), "host", "elapsed_s", *[
            v.cast("double").alias(c) for v, c in zip(values, ("first", "second", "total"))]))
    rows = series[0].unionByName(series[1]).unionByName(series[2])
    axes = rows.groupBy("run_id", "plot").agg(
        F.array_sort(F.collect_set("host")).alias("hosts"), F.min("elapsed_s").alias("min_elapsed_s"),
        F.max("elapsed_s").alias("max_elapsed_s"))
    replace_output(rows.sparkSession, f"{path}/axes", lambda folder: axes.write.mode("overwrite").json(folder))
    return rows


def profile_extents(profile: DataFrame, value_col: str = "total") -> DataFrame:
    """Per run: sorted host list, elapsed-time span and peak of ``value_col``."""
    return profile.groupBy("run_id").agg(
        sorted_distinct_list("host").alias("hosts"),
        F.min("elapsed_s").alias("min_elapsed_s"),
        F.max("elapsed_s").alias("max_elapsed_s"),
        F.max(value_col).alias("peak"))


def run_hosts(events: DataFrame) -> DataFrame:
    """``(experiment_run_id, hosts, n_hosts)``: sorted distinct hosts per run."""
    per = events.select("experiment_run_id", "host").distinct()
    return per.groupBy("experiment_run_id").agg(
        F.array_join(F.array_sort(F.collect_list("host")), " ").alias("hosts"),
        F.count(F.lit(1)).alias("n_hosts"))


def host_stragglers(exp: DataFrame, runs: DataFrame, events: DataFrame) -> DataFrame:
    """Per run, the host(s) with the greatest mean total CPU; ties kept. Each
    mean is computed once and only the few hosts of a run are ranked."""
    means = cpu_profile(exp, runs, events).groupBy("run_id", "host").agg(F.avg("total").alias("mean_total"))
    rank = F.rank().over(Window.partitionBy("run_id").orderBy(F.desc("mean_total")))
    return means.withColumn("__rank", rank).where("__rank = 1").select("run_id", "host", "mean_total")


def run_resource_summary(exp: DataFrame, runs: DataFrame, events: DataFrame) -> DataFrame:
    """One row per run with samples: runtime, host count, sample count, mean
    total CPU over paired samples, mean disk rates and peak network kB.

    The samples are read once. Those of one instant give the number of usr and
    sys pairs (repeats multiply), the sum over these pairs and the greatest
    pair of network values, which then add up per host and per run.
    """
    dims = run_dims(exp, runs).join(runs.select(F.col("id").alias("run_id"), "time"), "run_id")
    value = F.coalesce("v_double", F.lit(0.0))
    of = lambda metric, v=value: F.when(F.col("name") == metric, v)
    kb = F.round(value / 1000.0).cast("long")
    instant = events.groupBy(F.col("experiment_run_id").alias("run_id"), "host", "v_timestamp").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(of(CPU_USR)).alias("usr_n"), F.sum(of(CPU_USR)).alias("usr"),
        F.count(of(CPU_SYS)).alias("sys_n"), F.sum(of(CPU_SYS)).alias("sys"),
        F.max(of(NET_SEND, kb)).alias("send"), F.max(of(NET_RECV, kb)).alias("recv"),
        *[f(of(m, F.col("v_double"))).alias(n) for m, n in ((DISK_READ, "read"), (DISK_WRITE, "write"))
          for f, n in ((F.sum, n), (F.count, f"{n}_n"))])
    sums = ["samples", "pairs", "cpu", "read", "read_n", "write", "write_n"]
    host = instant.withColumns({
        "pairs": F.col("usr_n") * F.col("sys_n"),
        "cpu": (F.col("usr") * F.col("sys_n") + F.col("sys") * F.col("usr_n")) / 100.0,
        "net": F.col("send") + F.col("recv"),
    }).groupBy("run_id", "host").agg(*[F.sum(c).alias(c) for c in sums], F.max("net").alias("net"))
    run = host.groupBy("run_id").agg(
        *[F.sum(c).alias(c) for c in sums], F.max("net").alias("net_peak_kb"), F.count(F.lit(1)).alias("hosts"))
    mean = lambda total, n: F.when(F.col(n) > 0, F.col(total) / F.col(n))
    return run.join(dims, "run_id").select(
        "run_id", "suite", "name", "run", "time", "hosts", "samples", mean("cpu", "pairs").alias("cpu_mean"),
        mean("read", "read_n").alias("read_mean"), mean("write", "write_n").alias("write_mean"), "net_peak_kb")


#: metrics that add up to what a run used, by the resource
RESOURCES = {"cpu": (CPU_USR, CPU_SYS), "read": (DISK_READ,), "written": (DISK_WRITE,), "sent": (NET_SEND,), "received": (NET_RECV,)}


def held_rates(events: DataFrame) -> DataFrame:
    """``run_id``, ``host``, ``name``, ``rate``, ``since`` and ``until``: every
    value of the resource metrics with the time it holds for, in microseconds.

    A value is the mean rate since the sample before it (of the same run, host
    and metric), so ``since`` is null for the first one. Copies of a sample
    count once and null values are left out.
    """
    used = [m for names in RESOURCES.values() for m in names]
    values = events.where(F.col("name").isin(used) & F.col("v_double").isNotNull())
    rates = gathered(values, "experiment_run_id", "host", "name").groupBy(*EVENT_KEY).agg(F.min("v_double").alias("rate"))
    series = Window.partitionBy("experiment_run_id", "host", "name").orderBy("v_timestamp")
    return rates.select(F.col("experiment_run_id").alias("run_id"), "host", "name", "rate",
                        F.unix_micros(F.lag("v_timestamp").over(series)).alias("since"), F.unix_micros("v_timestamp").alias("until"))


def _resource_sums(amount: Column) -> list[Column]:
    """Sums of ``amount`` over the metrics of each resource; CPU in whole hosts."""
    return [(F.sum(F.when(F.col("name").isin(*metrics), amount)) / (100.0 if resource == "cpu" else 1.0)).alias(resource)
            for resource, metrics in RESOURCES.items()]


def run_resource_totals(exp: DataFrame, runs: DataFrame, events: DataFrame) -> DataFrame:
    """What each run with samples used in all: CPU seconds of fully busy
    hosts, and bytes read, written, sent and received (see
    :func:`held_rates`)."""
    seconds = (F.col("until") - F.col("since")) / 1e6
    sums = held_rates(events).groupBy("run_id").agg(*_resource_sums(F.col("rate") * seconds))
    sampled = events.select(F.col("experiment_run_id").alias("run_id")).distinct()
    return run_dims(exp, runs).join(sampled, "run_id", "left_semi").join(sums, "run_id", "left").select(
        "run_id", "suite", "name", "run", F.col("cpu").alias("cpu_s"), *[F.col(r).alias(f"{r}_bytes") for r in RESOURCES if r != "cpu"])


def cluster_load(exp: DataFrame, runs: DataFrame, events: DataFrame, step: int = 10) -> DataFrame:
    """How busy all hosts of a run were together, per step of ``step`` seconds
    since its first sample: ``run_id``, ``elapsed_s``, ``hosts``, ``cpu`` (busy
    hosts) and ``read``, ``written``, ``sent`` and ``received`` (bytes a second).

    A value counts for the part of each step in which it holds, time without a
    value as 0, so the steps add up to :func:`run_resource_totals`. A resource
    without a value in a step is null, and steps without any have no row.
    """
    size = step * 1_000_000
    known = F.broadcast(run_dims(exp, runs).select(F.col("run_id").alias("experiment_run_id")))
    samples = events.join(known, "experiment_run_id", "left_semi")
    zero = samples.groupBy(F.col("experiment_run_id").alias("run_id")).agg(F.unix_micros(F.min("v_timestamp")).alias("zero"))
    held = held_rates(samples).where("since IS NOT NULL").join(F.broadcast(zero), "run_id").select(
        "run_id", "host", "name", "rate", (F.col("since") - F.col("zero")).alias("since"), (F.col("until") - F.col("zero")).alias("until"))
    steps = held.withColumn("step", F.explode(F.sequence(F.expr(f"since div {size}"), F.expr(f"(until - 1) div {size}"))))
    inside = F.least("until", (F.col("step") + 1) * size) - F.greatest("since", F.col("step") * size)
    # First per host, so that a busy step of a long run is folded before its hosts meet.
    hosts = steps.groupBy("run_id", "step", "host").agg(*_resource_sums(F.col("rate") * inside / float(size)))
    return hosts.groupBy("run_id", (F.col("step") * step).alias("elapsed_s")).agg(
        F.count(F.lit(1)).alias("hosts"), *[F.sum(r).alias(r) for r in RESOURCES])


#: line layout of the plot data of a run's load; a missing value is a dash
LOAD_COLUMNS = ("elapsed_s", "hosts", *RESOURCES)


def export_cluster_load(load: DataFrame, path: str) -> None:
    """Write one series per run below ``path`` (``run_id=<id>/``) in order of
    time, as fixed-width columns; earlier output is replaced."""
    line = F.concat(*[F.rpad(F.coalesce(F.col(c).cast("string"), F.lit("-")), 26, " ") for c in LOAD_COLUMNS])
    write_sorted_per_key(load, line, "run_id", ["elapsed_s"], path)


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per distinct sample (all five columns; nulls compare equal)."""
    return gathered(events.select(*EVENT_COLUMNS), *EVENT_KEY).dropDuplicates(list(EVENT_COLUMNS))


def classify_events(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Every sample with a ``status``: 'unknown_run', 'null_value', 'repeat'
    (copies beyond the first) or 'ok'.

    Exact copies are counted by one keyed aggregation, then expanded back to
    one row per input row.
    """
    known = runs.select(F.col("id").alias("experiment_run_id")).distinct().withColumn(
        "__known", F.lit(True))
    grouped = gathered(events, *EVENT_KEY).groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    flagged = grouped.join(F.broadcast(known), "experiment_run_id", "left")
    expanded = flagged.select(*EVENT_COLUMNS, "__known",
                              F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int")))
                              .alias("__copy"))
    status = (F.when(F.col("__known").isNull(), F.lit("unknown_run"))
              .when(F.col("v_double").isNull(), F.lit("null_value"))
              .when(F.col("__copy") > 1, F.lit("repeat"))
              .otherwise(F.lit("ok")))
    return expanded.select(*EVENT_COLUMNS, status.alias("status"))


def quarantine_job(runs: DataFrame, events: DataFrame, out_dir: str) -> DataFrame:
    """Classify samples and store them in one pass as two tables below
    ``out_dir``: the clean samples in ``table=clean`` and all others, with
    their status, in ``table=quarantine`` (see :func:`clean_samples` and
    :func:`quarantined_samples`).

    Earlier tables are replaced once the new ones are complete. Returns every
    classified row, read back.
    """
    spark = events.sparkSession
    table = F.when(F.col("status") == "ok", F.lit("clean")).otherwise(F.lit("quarantine"))
    rows = classify_events(runs, events).withColumn("table", table)
    replace_output(spark, out_dir, lambda folder: rows.write.mode("overwrite").partitionBy("table", "status").parquet(folder))
    return _read_classified(spark, out_dir)


def _read_classified(spark: SparkSession, path: str) -> DataFrame:
    """Stored samples with their ``status`` (a filter on it prunes folders)."""
    schema = T.StructType([*SCHEMAS["experiment_event"].fields, T.StructField("status", T.StringType())])
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*EVENT_COLUMNS, "status")


def clean_samples(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean sample table written by :func:`quarantine_job`."""
    return _read_classified(spark, f"{out_dir.rstrip('/')}/table=clean").drop("status")


def quarantined_samples(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine table written by :func:`quarantine_job`, with the reason."""
    return _read_classified(spark, f"{out_dir.rstrip('/')}/table=quarantine")


def cpu_minute_rollup(events: DataFrame) -> DataFrame:
    """Per run, host and UTC minute: mean usr and sys CPU and usr sample count."""
    ev = events.where(F.col("name").isin(CPU_USR, CPU_SYS))
    usr = F.col("name") == F.lit(CPU_USR)
    return ev.groupBy("experiment_run_id", "host",
                      F.date_trunc("minute", "v_timestamp").alias("minute")).agg(
        F.avg(F.when(usr, F.col("v_double"))).alias("usr_avg"),
        F.avg(F.when(~usr, F.col("v_double"))).alias("sys_avg"),
        F.count_if(usr).alias("samples"))


def cpu_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of user CPU per host."""
    ev = events.where((F.col("name") == F.lit(CPU_USR)) & F.col("v_double").isNotNull())
    agg = ev.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v_double", [0.5, 0.95], accuracy).alias("__q"))
    return agg.select("host", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"))
