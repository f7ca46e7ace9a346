"""Analyses of runs, on small tables whose answer is known."""

import json
import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from compare import normalize, same_bag, spark_rows
from pyspark.sql import functions as F

from wordloom import catalog
from wordloom.plans import experiments as ex
from wordloom.plans import generator as gen
from wordloom.plans import monitoring as mon
from wordloom.sources.tables import SCHEMAS


def test_one_odd_run_among_equal_ones_is_flagged(spark):
    schema = "run_id long, suite string, name string, run int, exit_code int, " + ", ".join(
        f"{m} double" for m in ex.MEASURES)
    rows = [(i, "s", "slow", i, 0, t, 0.5, 1e6, 1e6, 500.0) for i, t in enumerate([100.0, 100.0, 100.0, 800.0])]
    rows += [(10 + i, "s", "busy", i, 0, 1000.0 + i, cpu, None, None, None) for i, cpu in enumerate([0.2, 0.21, 0.2, 0.9])]
    rows += [(20, "s", "alone", 1, 3, None, None, None, None, None), (21, "s", "two", 1, None, 5.0, None, None, None, None),
             (22, "s", "two", 2, None, 900.0, None, None, None, None)]
    got = {r.run_id: r.flags for r in ex.run_anomalies(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == len(rows)
    assert {k: v for k, v in got.items() if v} == {3: ["time"], 13: ["cpu_mean"], 20: ["failed", "no_runtime"]}


def test_prediction_recovers_the_law_of_each_engine(spark):
    laws = {"flink": (9e4, 0.1), "spark": (5e4, 0.3)}
    left_out = ("s", "spark", 20)
    exp, runs = [], []
    for engine, (scale, exponent) in laws.items():
        for hosts in (5, 10, 20, 40):
            if ("s", engine, hosts) != left_out:
                exp.append((len(exp), "s", f"wc.{engine}.top{hosts:03d}"))
                runs += [(3 * len(exp) + i, exp[-1][0], i, round(f * scale * hosts ** exponent), 0)
                         for i, f in enumerate((1, 1, 8))]  # one run in three is an outlier
    exp.append((len(exp), "single", "wc.spark.top010"))
    runs.append((99, exp[-1][0], 1, 1000, 0))
    got = {(r.suite, r.engine, r.hosts): r for r in ex.predict_runtimes(
        spark.createDataFrame(exp, SCHEMAS["experiment"]), spark.createDataFrame(runs, SCHEMAS["experiment_run"])).collect()}
    assert len(got) == 2 * 5 + 2
    for (suite, engine, hosts), r in got.items():
        scale, exponent = laws[engine] if suite == "s" else (1000 / 10 ** 0.3, 0.3)
        assert r.predicted_ms == pytest.approx(scale * hosts ** exponent, rel=1e-3)
    assert got[left_out].measured_ms is None and got[left_out].runs == 0


def test_plots_of_a_run_equal_its_exports(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    plots = catalog.selected_run_plot_job(spark, root)
    runs = [r.run_id for r in catalog.select_runs(spark, root).collect()]
    exports = {"cpu": (catalog.cpu_profile_export, ["usr", "sys", "total"]), "disk": (catalog.disk_profile_export, ["read", "write"]),
               "network": (catalog.network_profile_export, ["send_kb", "recv_kb", "total_kb"])}
    for plot, (export, values) in exports.items():
        want = export(spark, root).where(F.col("run_id").isin(runs)).select(
            "run_id", "host", "elapsed_s", *[F.col(v).cast("double") for v in values])
        got = plots.where(F.col("plot") == plot).select(
            "run_id", "host", "elapsed_s", *["first", "second", "total"][:len(values)])
        assert got.count() > 0 and same_bag(normalize(spark_rows(got)), normalize(spark_rows(want)))
    assert catalog.selected_run_plot_job(spark, root, name="no such experiment").count() == 0


def test_plot_files_and_axes(spark, tmp_path):
    start = datetime(2026, 9, 1)
    metrics = [mon.CPU_USR, mon.CPU_SYS, mon.DISK_READ, mon.DISK_WRITE, mon.NET_SEND, mon.NET_RECV]
    events = spark.createDataFrame([(7, m, h, start + timedelta(seconds=s), 1000.0) for m in metrics
                                    for h in ("b", "a") for s in (0, 5)], SCHEMAS["experiment_event"])
    exp = spark.createDataFrame([(1, "s", "e")], SCHEMAS["experiment"])
    runs = spark.createDataFrame([(7, 1, 1, 10, 0)], SCHEMAS["experiment_run"])
    for _ in range(2):
        mon.plot_run(exp, runs, events, str(tmp_path))
    for plot in ("cpu", "disk", "network"):
        files = list(Path(tmp_path, plot, "run_id=7").glob("part-*"))
        assert len(files) == 1 and len(files[0].read_text().splitlines()) == 4
    axes = [json.loads(line) for f in Path(tmp_path, "axes").glob("part-*") for line in f.read_text().splitlines()]
    assert sorted(a["plot"] for a in axes) == ["cpu", "disk", "network"]
    assert all((a["hosts"], a["min_elapsed_s"], a["max_elapsed_s"]) == (["a", "b"], 0.0, 5.0) for a in axes)


def test_damage_to_a_written_corpus_shows(spark, tmp_path):
    root = str(tmp_path)
    specs = spark.createDataFrame([(1, 2, 300, 50, "Uniform", "/one"), (2, 1, 200, 20, "Zipf[1.5]", "/two"),
                                   (3, 1, 200, 20, "Zipf", "/bad")], SCHEMAS["generator_specs"])
    whole = {r.spec_id: r for r in gen.check_written_corpora(spark, specs, root).collect()}
    assert {k: (r.planned_words, r.written_words, r.differing_words) for k, r in whole.items()} == {
        1: (600, 600, 0), 2: (200, 200, 0)}
    part = next(Path(root, "one").glob("part-*"))
    lines = part.read_text().splitlines()
    damaged = spark.createDataFrame([(line,) for line in [*lines[1:], "notaword1"]], "word string")
    listed = gen.spec_list(specs)[:1]
    rest = [line for p in Path(root, "one").glob("part-*") if p != part for line in p.read_text().splitlines()]
    written = damaged.union(spark.createDataFrame([(line,) for line in rest], "word string")).groupBy("word").agg(
        F.count("*").alias("written")).withColumn("spec_id", F.lit(1))
    planned = gen.planned_word_counts(spark, listed, gen.dictionary(spark, 50))
    summary, differing = gen.compare_word_counts(planned, written)
    assert summary.first().differing_words == 2
    assert {r.word for r in differing.collect()} == {lines[0], "notaword1"}
