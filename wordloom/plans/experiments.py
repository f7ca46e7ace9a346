"""Runtime reports over the experiment-results store.

``experiment`` and ``experiment_run`` are small dimension tables (a row per
experiment and per run); every report here is a join of the two followed by a
keyed aggregation, so the planner broadcasts whichever side it measures small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.operators.ranking import top_with_ties


def join_runs(exp: DataFrame, runs: DataFrame) -> DataFrame:
    """Inner join of runs to their experiment: ``run_id, experiment_id, suite,
    name, run, time, exit_code``. Runs of missing experiments drop out."""
    e = exp.select(F.col("id").alias("experiment_id"), "suite", "name")
    r = runs.select(F.col("id").alias("run_id"), "experiment_id", "run", "time",
                    *([c for c in ("exit_code",) if c in runs.columns]))
    return r.join(e, "experiment_id")


def runtime_summary(exp: DataFrame, runs: DataFrame, suite: str | None = None) -> DataFrame:
    """Per (suite, name): min, max and sum minus both extremes of the runtimes
    in ms, ordered by suite and name."""
    j = join_runs(exp, runs)
    if suite is not None:
        j = j.where(F.col("suite") == F.lit(suite))
    agg = j.groupBy("suite", "name").agg(
        F.min("time").alias("min_time"), F.max("time").alias("max_time"),
        F.sum("time").alias("__sum"))
    return agg.select(
        "suite", "name", "min_time", "max_time",
        (F.col("__sum") - F.col("min_time") - F.col("max_time")).cast("long").alias("trimmed_sum"),
    ).orderBy("suite", "name")


def runtime_stats(exp: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (suite, name): mean (2 places), median, max and min runtime in
    seconds and the number of runs, ordered by name and suite."""
    j = join_runs(exp, runs)
    secs = F.col("time") / F.lit(1000.0)
    agg = j.groupBy("name", "suite").agg(
        F.avg(F.col("time").cast("decimal(30,0)")).alias("__avg"),
        F.median(secs).alias("median_s"),
        F.max(secs).alias("max_s"),
        F.min(secs).alias("min_s"),
        F.count(F.lit(1)).alias("n_runs"),
    )
    return agg.select(
        "name", "suite",
        F.round(F.col("__avg") / F.lit(1000), 2).cast("decimal(18,2)").alias("avg_s"),
        F.col("median_s").cast("double").alias("median_s"), "max_s", "min_s", "n_runs",
    ).orderBy("name", "suite")


def run_listing(exp: DataFrame, runs: DataFrame) -> DataFrame:
    """``(name, suite, runtime, run)``: one row per run with its experiment."""
    return join_runs(exp, runs).select("name", "suite", F.col("time").alias("runtime"), "run")


def select_runs(exp: DataFrame, runs: DataFrame, suite: str, name: str, run: int) -> DataFrame:
    """Runs matching suite, experiment name and run number exactly."""
    j = join_runs(exp, runs).where(
        (F.col("suite") == F.lit(suite)) & (F.col("name") == F.lit(name))
        & (F.col("run") == F.lit(run)))
    return j.select("run_id", "experiment_id", "suite", "name", "run", "time")


def slowest_runs(exp: DataFrame, runs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` slowest runs with ``rank``; ties at the cut kept."""
    j = join_runs(exp, runs).where(F.col("time").isNotNull())
    return top_with_ties(j, "time", n).select("run_id", "suite", "name", "run", "time", "rank")


def dedup_latest(runs: DataFrame) -> DataFrame:
    """One row per (experiment_id, run): the row with the greatest id."""
    cols = runs.columns
    best = runs.groupBy("experiment_id", "run").agg(
        F.max_by(F.struct(*cols), F.col("id")).alias("__r"))
    return best.select("__r.*")


def warmup_trend(exp: DataFrame, runs: DataFrame) -> DataFrame:
    """Per experiment with two or more distinct run numbers: least-squares
    line ``time = intercept + slope * run``."""
    j = join_runs(exp, runs).where(F.col("time").isNotNull())
    y = F.col("time").cast("double")
    x = F.col("run").cast("double")
    agg = j.groupBy("experiment_id", "suite", "name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("run").alias("__runs"),
        F.regr_intercept(y, x).alias("intercept_ms"),
        F.regr_slope(y, x).alias("slope_ms"),
    )
    return agg.where(F.col("__runs") >= 2).select(
        "experiment_id", "suite", "name", "runs", "intercept_ms", "slope_ms")


def runtime_quantiles(exp: DataFrame, runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile runtime per (suite, name)."""
    j = join_runs(exp, runs).where(F.col("time").isNotNull())
    agg = j.groupBy("suite", "name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("time", [0.5, 0.9, 0.99], accuracy).alias("__q"))
    return agg.select(
        "suite", "name", "n",
        F.col("__q")[0].cast("long").alias("p50"),
        F.col("__q")[1].cast("long").alias("p90"),
        F.col("__q")[2].cast("long").alias("p99"))


def format_report(summary: DataFrame) -> DataFrame:
    """``(suite, line)``: the runtime summary rendered as fixed-width table
    lines, one table per suite (a header with its name, then rows by name)."""
    header = F.format_string("%-40s %12s %12s %14s", F.col("suite"), F.lit("min_time"),
                             F.lit("max_time"), F.lit("trimmed_sum"))
    body = F.format_string("%-40s %12s %12s %14s", F.col("name"),
                           F.col("min_time").cast("string"), F.col("max_time").cast("string"),
                           F.col("trimmed_sum").cast("string"))
    heads = summary.select("suite").distinct().select(
        "suite", F.lit(0).alias("__o"), F.lit("").alias("name"), header.alias("line"))
    rows = summary.select("suite", F.lit(1).alias("__o"), "name", body.alias("line"))
    return heads.unionByName(rows).orderBy("suite", "__o", "name").select("suite", "line")


#: what is compared between runs of an experiment, and the smallest spread that
#: counts for each (ms, share of a host, bytes a second, kB)
MEASURES = {"time": 1.0, "cpu_mean": 0.01, "read_mean": 1e5, "write_mean": 1e5, "net_peak_kb": 100.0}


def run_anomalies(profiles: DataFrame, threshold: float = 3.5, min_spread: float = 0.05) -> DataFrame:
    """Flag runs that ran or used resources unlike the other runs of their experiment.

    ``profiles`` holds ``run_id, suite, name, run, exit_code`` and the columns
    of :data:`MEASURES`, null where not measured. The score of a measure is its
    distance from the experiment's median in units of the usual spread: 1.4826
    times the median distance, but no less than ``min_spread`` of the median, so
    one odd run shows even where all others are equal. A score above
    ``threshold``, a failure and a missing runtime are flagged.
    """
    key = ["suite", "name"]
    middle = profiles.groupBy(*key).agg(*[F.median(m).alias(f"{m}_median") for m in MEASURES])
    away = profiles.join(middle, key).withColumns(
        {f"{m}_away": F.abs(F.col(m) - F.col(f"{m}_median")) for m in MEASURES})
    usual = away.groupBy(*key).agg(*[F.median(f"{m}_away").alias(f"{m}_usual") for m in MEASURES])
    score = lambda m, least: F.col(f"{m}_away") / F.greatest(
        1.4826 * F.col(f"{m}_usual"), min_spread * F.abs(f"{m}_median"), F.lit(least))
    scored = away.join(usual, key).withColumns({f"{m}_score": score(m, least) for m, least in MEASURES.items()})
    flags = F.array_compact(F.array(
        *[F.when(F.col(f"{m}_score") > threshold, F.lit(m)) for m in MEASURES],
        F.when(F.col("exit_code") != 0, F.lit("failed")),
        F.when(F.col("time").isNull(), F.lit("no_runtime"))))
    return scored.select("run_id", *key, "run", *MEASURES, *[f"{m}_score" for m in MEASURES],
                         flags.alias("flags"), (F.size(flags) > 0).alias("is_anomaly"))


def engine_runs(exp: DataFrame, runs: DataFrame) -> DataFrame:
    """``suite, engine, hosts, time`` of all timed runs of the word-count
    experiments named ``wc.<engine>.top<hosts>``."""
    name = r"\Awc\.(flink|spark)\.top([0-9]{1,9})\z"
    e = exp.where(F.col("name").rlike(name)).select(
        F.col("id").alias("experiment_id"), "suite", F.regexp_extract("name", name, 1).alias("engine"),
        F.regexp_extract("name", name, 2).cast("int").alias("hosts"))
    return runs.where(F.col("time").isNotNull()).join(e, "experiment_id").select("suite", "engine", "hosts", "time")


def compare_engines(exp: DataFrame, runs: DataFrame) -> DataFrame:
    """Number of runs and median runtime of both engines for each suite and
    cluster size that both have run, and their ratio (null over zero)."""
    time = lambda engine: F.when(F.col("engine") == engine, F.col("time"))
    both = engine_runs(exp, runs).groupBy("suite", "hosts").agg(
        F.count(time("flink")).alias("flink_runs"), F.count(time("spark")).alias("spark_runs"),
        F.median(time("flink")).alias("flink_ms"), F.median(time("spark")).alias("spark_ms"))
    return both.where("flink_runs > 0 and spark_runs > 0").withColumn(
        "spark_to_flink", F.try_divide("spark_ms", "flink_ms"))


def scaling_efficiency(exp: DataFrame, runs: DataFrame) -> DataFrame:
    """Median runtime of each suite, engine and cluster size, and the runtime
    at the smallest size over it. Data grows with the cluster, so 1 is ideal."""
    sizes = engine_runs(exp, runs).groupBy("suite", "engine", "hosts").agg(
        F.count(F.lit(1)).alias("runs"), F.median("time").alias("runtime_ms"))
    first = Window.partitionBy("suite", "engine")
    base = F.min(F.struct("hosts", "runtime_ms")).over(first)
    return sizes.withColumn("base", base).select(
        "suite", "engine", "hosts", "runs", "runtime_ms", F.col("base.hosts").alias("base_hosts"),
        F.try_divide(F.col("base.runtime_ms"), F.col("runtime_ms")).alias("efficiency"))


def predict_runtimes(exp: DataFrame, runs: DataFrame) -> DataFrame:
    """Learn how the runtime of each suite and engine grows with the cluster
    and predict it for every size the suite has, measured or not, and for twice
    the largest one.

    The law is ``runtime = c * hosts ^ exponent``, fitted by least squares to the
    logarithms of the median runtimes of successful runs. An engine measured at
    a single size of a suite takes its mean exponent over all other suites
    (null if there is none).
    """
    good = runs.where("time > 0 AND coalesce(exit_code, 0) = 0")
    sizes = engine_runs(exp, good).where("hosts > 0").groupBy("suite", "engine", "hosts").agg(
        F.count(F.lit(1)).alias("runs"), F.median("time").alias("measured_ms"))
    x, y = F.log("hosts"), F.log("measured_ms")
    fits = sizes.groupBy("suite", "engine").agg(
        F.regr_slope(y, x).alias("own"), F.avg(x).alias("x"), F.avg(y).alias("y"))
    laws = fits.join(fits.groupBy("engine").agg(F.avg("own").alias("common")), "engine").select(
        "suite", "engine", "x", "y", F.coalesce("own", "common").alias("exponent"))
    wanted = sizes.select("suite", "hosts").union(
        sizes.groupBy("suite").agg((2 * F.max("hosts")).alias("hosts"))).distinct()
    predicted = F.exp(F.col("y") + F.col("exponent") * (x - F.col("x")))
    return wanted.join(laws, "suite").join(sizes, ["suite", "engine", "hosts"], "left").select(
        "suite", "engine", "hosts", F.coalesce("runs", F.lit(0)).alias("runs"), "measured_ms",
        predicted.alias("predicted_ms"), "exponent")
