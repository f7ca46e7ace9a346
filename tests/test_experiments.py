import datetime as dt

from wordloom.plans import experiments as ex
from wordloom.plans import monitoring as mon


def _tables(spark):
    exp = spark.createDataFrame([(1, "s", "a"), (2, "s", "b"), (3, "s", "c"), (4, "s", "d")],
                                "id long, suite string, name string")
    runs = spark.createDataFrame(
        [(10, 1, 1, 1000, 0), (11, 1, 2, 3000, 0), (12, 1, 3, 2000, 0), (20, 2, 1, 500, 0),
         (30, 3, 1, 1000, 0), (31, 3, 2, 2000, 0), (32, 3, 3, 3000, 1), (33, 3, 4, 10000, 0),
         (99, 42, 1, 7, 0)],
        "id long, experiment_id long, run int, time long, exit_code int")
    return exp, runs


def test_runtime_summary(spark):
    exp, runs = _tables(spark)
    got = [tuple(r) for r in ex.runtime_summary(exp, runs).collect()]
    assert got == [("s", "a", 1000, 3000, 2000), ("s", "b", 500, 500, -500),
                   ("s", "c", 1000, 10000, 5000)]


def test_runtime_stats(spark):
    exp, runs = _tables(spark)
    got = {r.name: (float(r.avg_s), r.median_s, r.n_runs) for r in ex.runtime_stats(exp, runs).collect()}
    assert got == {"a": (2.0, 2.0, 3), "b": (0.5, 0.5, 1), "c": (4.0, 2.5, 4)}


def test_slowest_and_dedup(spark):
    exp, runs = _tables(spark)
    top = sorted((r["rank"], r.run_id) for r in ex.slowest_runs(exp, runs, 2).collect())
    assert top == [(1, 33), (2, 11), (2, 32)]
    again = runs.union(spark.createDataFrame([(40, 1, 1, 1, 0)], runs.schema))
    merged = {(r.experiment_id, r.run): r.id for r in ex.dedup_latest(again).collect()}
    assert merged[(1, 1)] == 40 and len(merged) == 9


def _ts(seconds):
    return dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def test_cpu_profile_pairs(spark):
    exp = spark.createDataFrame([(1, "s", "e")], "id long, suite string, name string")
    runs = spark.createDataFrame([(5, 1, 1, 100, 0)],
                                 "id long, experiment_id long, run int, time long, exit_code int")
    usr, sys = mon.CPU_USR, mon.CPU_SYS
    events = spark.createDataFrame([
        (5, usr, "h1", _ts(0), 10.0),
        (5, usr, "h1", _ts(1.5), 50.0), (5, sys, "h1", _ts(1.5), 10.0),
        (5, usr, "h2", _ts(2), 20.0), (5, sys, "h2", _ts(2), None),
        (5, usr, "h2", _ts(3), 25.0), (5, usr, "h2", _ts(3), 25.0), (5, sys, "h2", _ts(3), 25.0),
        (6, usr, "h9", _ts(0), 1.0), (6, sys, "h9", _ts(0), 1.0),
    ], "experiment_run_id long, name string, host string, v_timestamp timestamp, v_double double")
    got = sorted((r.host, r.elapsed_s, round(r.usr, 6), round(r.sys, 6), round(r.total, 6))
                 for r in mon.cpu_profile(exp, runs, events).collect())
    assert got == [("h1", 1.5, 0.5, 0.1, 0.6), ("h2", 2.0, 0.2, 0.0, 0.2),
                   ("h2", 3.0, 0.25, 0.25, 0.5), ("h2", 3.0, 0.25, 0.25, 0.5)]


def test_quarantine_statuses(spark):
    runs = spark.createDataFrame([(5, 1, 1, 100, 0)],
                                 "id long, experiment_id long, run int, time long, exit_code int")
    ev = spark.createDataFrame([
        (5, "m", "h", _ts(0), 1.0), (5, "m", "h", _ts(0), 1.0), (5, "m", "h", _ts(1), None),
        (7, "m", "h", _ts(0), 1.0),
    ], "experiment_run_id long, name string, host string, v_timestamp timestamp, v_double double")
    got = sorted(r.status for r in mon.classify_events(runs, ev).collect())
    assert got == ["null_value", "ok", "repeat", "unknown_run"]


def test_quarantine_tables(spark, tmp_path):
    runs = spark.createDataFrame([(5, 1, 1, 100, 0)],
                                 "id long, experiment_id long, run int, time long, exit_code int")
    ev = spark.createDataFrame([
        (5, "m", "h", _ts(0), 1.0), (5, "m", "h", _ts(0), 1.0), (5, "m", "h", _ts(1), None),
        (7, "m", "h", _ts(0), 1.0), (5, "m", "h", _ts(2), 2.0),
    ], "experiment_run_id long, name string, host string, v_timestamp timestamp, v_double double")
    out = str(tmp_path / "q")
    mon.quarantine_job(runs, ev, out)
    got = mon.quarantine_job(runs, ev, out)
    assert got.count() == 5
    clean = mon.clean_samples(spark, out)
    assert clean.columns == list(mon.EVENT_COLUMNS) and clean.count() == 2
    assert sorted(r.status for r in mon.quarantined_samples(spark, out).collect()) == [
        "null_value", "repeat", "unknown_run"]
