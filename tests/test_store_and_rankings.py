"""Repaired stores, cluster load and rankings on small tables with known answers."""

import datetime as dt
import glob
import math
import os
import random

import numpy as np
import pytest
from conftest import lines_df
from pyspark.sql import functions as F

from wordloom.plans import monitoring as mon
from wordloom.plans import rankings
from wordloom.plans import results_store as store
from wordloom.sources.tables import SCHEMAS, read_table

START = dt.datetime(2026, 9, 1)


def tables(spark, exp, runs, events=()):
    rows = [exp, runs, [(run, name, host, START + dt.timedelta(seconds=s), v) for run, name, host, s, v in events]]
    return [spark.createDataFrame(r, SCHEMAS[n]) for r, n in zip(rows, ("experiment", "experiment_run", "experiment_event"))]


def test_repair_merges_experiments_and_loses_nothing(spark, tmp_path):
    exp = [(1, "s", "a"), (4, "s", "a"), (2, "s", "b"), (3, "t", "a")]
    runs = [(10, 1, 1, 100, 0), (11, 4, 1, None, 1), (12, 4, 2, 300, 0), (13, 9, 1, 5, 0), (14, 2, 1, 7, None)]
    events = [(11, "m", "h", 0, 1.0), (11, "m", "h", 0, 1.0), (11, "m", "h", 1, None), (10, "m", "h", 0, 1.0), (77, "m", "h", 0, 2.0)]
    inputs, out = tables(spark, exp, runs, events), str(tmp_path / "store")
    expected = [(11, 1, "s", "a", 1, None, 1, 2), (12, 1, "s", "a", 2, 300, 0, 0), (14, 2, "s", "b", 1, 7, None, 0)]
    for _ in range(2):  # a rerun replaces the first
        assert sorted(map(tuple, store.repair_results(*inputs, out).collect())) == expected
    aside = {n: sorted((r[0], r.reason) for r in store.read_repaired(spark, out, n, "set_aside").collect()) for n in SCHEMAS if n.startswith("experiment")}
    assert aside == {"experiment": [(4, "repeated_experiment")], "experiment_run": [(10, "superseded_run"), (13, "unknown_experiment")],
                     "experiment_event": [(10, "no_such_run"), (11, "repeated_sample"), (77, "no_such_run")]}


def test_a_repaired_store_stays_as_it_is(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    names = ("experiment", "experiment_run", "experiment_event")
    inputs = [read_table(spark, root, n) for n in names]
    first = sorted(map(str, store.repair_results(*inputs, str(tmp_path / "a")).collect()))
    repaired = [store.read_repaired(spark, str(tmp_path / "a"), n) for n in names]
    for table, name, kept in zip(inputs, names, repaired):
        assert table.count() == kept.count() + store.read_repaired(spark, str(tmp_path / "a"), name, "set_aside").count()
    found = {r.finding for r in store.audit_results(*repaired).collect()}
    assert not found & {"experiment_repeated", "run_superseded", "run_without_experiment", "samples_without_run"}
    assert sorted(map(str, store.repair_results(*repaired, str(tmp_path / "b")).collect())) == first
    assert all(store.read_repaired(spark, str(tmp_path / "b"), n, "set_aside").isEmpty() for n in names)


def test_load_is_averaged_over_steps(spark, tmp_path):
    events = [(1, "other", "h", 0, None), (1, mon.CPU_USR, "h", 5, 99.0), (1, mon.CPU_USR, "h", 25, 50.0), (1, mon.CPU_USR, "h", 25, 50.0),
              (1, mon.CPU_SYS, "g", 12, 1.0), (1, mon.CPU_SYS, "g", 20, 100.0), (1, mon.DISK_READ, "g", 30, 7.0), (1, mon.DISK_READ, "g", 60, 10.0)]
    load = mon.cluster_load(*tables(spark, [(1, "s", "a")], [(1, 1, 1, 9, 0)], [*events, (2, mon.CPU_USR, "h", 0, 1.0), (2, mon.CPU_USR, "h", 9, 1.0)]))
    rows = [tuple(r) for r in load.orderBy("elapsed_s").collect()]
    assert [r[:4] for r in rows] == [(1, 0, 1, 0.25), (1, 10, 2, pytest.approx(1.3)), (1, 20, 1, 0.25), (1, 30, 1, None), (1, 40, 1, None), (1, 50, 1, None)]
    assert [r[4] for r in rows] == [None] * 3 + [10.0] * 3 and {r[5:] for r in rows} == {(None, None, None)}
    mon.export_cluster_load(load, str(tmp_path / "load"))
    with open(glob.glob(f"{tmp_path}/load/run_id=1/part-*")[0]) as f:
        assert [int(line.split()[0]) for line in f] == [0, 10, 20, 30, 40, 50]


def test_load_adds_up_to_the_totals(spark, data_dir):
    inputs = [read_table(spark, os.path.join(data_dir, "sf0.001"), n) for n in ("experiment", "experiment_run", "experiment_event")]
    sums = {r.run_id: r for r in mon.cluster_load(*inputs).groupBy("run_id").agg(*[(F.sum(c) * 10).alias(c) for c in mon.RESOURCES]).collect()}
    for r in mon.run_resource_totals(*inputs).collect():
        got = sums.get(r.run_id)
        for column, total in zip(mon.RESOURCES, tuple(r)[4:]):
            assert (got[column] if got else None) == (pytest.approx(total, rel=1e-9) if total is not None else None)


def test_solutions_are_compared_within_their_suites(spark):
    rng = random.Random(0)
    speed = {f"pal.sol{i:03}": rng.uniform(0.5, 2) for i in range(6)} | {"sem.sol001": 1.0, "pal.sol900": 3.0, "pal.sol901": 1.0}
    exp, runs = [], []
    for suite in range(12):
        chosen = ["pal.sol900", "pal.sol901"] if suite == 0 else [*rng.sample(sorted(speed)[:6], 3), "sem.sol001"]
        for name in chosen:
            exp.append((len(exp), f"s{suite}", name))
            base = 1e9 * (suite + 1) * speed[name]  # long times, so that rounding to ms doesn't show
            runs += [(len(runs) + k, len(exp) - 1, k, int(base * f), 0) for k, f in enumerate((0.5, 1, 9))]
    exp += [(900, "s1", "pal.sol00x"), (901, "s1", "pal.sol777")]
    runs += [(9000, 900, 1, 5, 0), (9001, 901, 1, 5, 3), (9002, 901, 2, None, 0), (9003, 901, 3, 0, None)]
    found = {r.name: r for r in rankings.rank_solutions(*tables(spark, exp, runs)[:2]).collect()}
    assert set(found) == set(speed)
    assert {r.league for r in found.values()} == {"pal.sol000", "pal.sol900", "sem.sol001"}
    for league in ("pal.sol000", "pal.sol900", "sem.sol001"):
        members = [n for n, r in found.items() if r.league == league]
        mean = np.mean([math.log(speed[m]) for m in members])
        for m in members:
            assert found[m].relative_time == pytest.approx(speed[m] / math.exp(mean), rel=1e-6)
    assert found["sem.sol001"].suites == 11


def test_keywords_set_files_apart(spark):
    lines = ["the red fox", "The fox", "the blue whale WHALE", None, "", "the end"]
    df = lines_df(spark, lines, paths=["a", "a", "b", "b", "c", "d"])
    rows = {(r.path, r["rank"]): (r.word, r["count"], r.files) for r in rankings.file_keywords(df, 2).collect()}
    assert rows == {("a", 1): ("fox", 2, 1), ("a", 2): ("red", 1, 1), ("b", 1): ("whale", 2, 1), ("b", 2): ("blue", 1, 1), ("d", 1): ("end", 1, 1)}
    assert rankings.file_keywords(df.where("path = 'a'")).collect() == []
