"""Small hand-made cases of patterns, printed lines, reruns and summaries."""

from datetime import datetime, timedelta

from wordloom import catalog
from wordloom.functions.text import strip_edge_punct
from wordloom.plans import experiments as ex
from wordloom.plans import monitoring as mon
from wordloom.plans.generator import validate_specs
from wordloom.sources.tables import SCHEMAS


def test_patterns_end_at_the_end_of_the_text(spark):
    df = spark.createDataFrame([("ab!\r",), ("!ab!",)], "line string")
    assert [r[0] for r in df.select(strip_edge_punct(df.line)).collect()] == ["ab!\r", "ab"]
    specs = spark.createDataFrame([(1, 1, 10, 5, "Uniform\n", "/a"), (2, 1, 10, 5, "Uniform", "/b")], SCHEMAS["generator_specs"])
    assert {r.spec_id: r.reason is None for r in validate_specs(specs).collect()} == {1: False, 2: True}


def test_messages_are_printed(spark, data_dir, capsys):
    top = catalog.longest_palindrome_job(spark, f"{data_dir}/sf0.001")
    assert len(capsys.readouterr().out.splitlines()) == top.count()
    catalog.odd_semordnilap_job(spark, f"{data_dir}/sf0.001")
    assert capsys.readouterr().out.startswith("The result is ")


def test_reruns_keep_one_runs_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = sorted(catalog.run_dedup_latest(spark, root).collect())
    assert sorted(catalog.run_dedup_latest(spark, root).collect()) == first


def store(spark, samples):
    """One run of one experiment with the given (metric, host, second, value)."""
    start = datetime(2026, 9, 1)
    exp = spark.createDataFrame([(1, "s", "e")], SCHEMAS["experiment"])
    runs = spark.createDataFrame([(7, 1, 1, 500, 0)], SCHEMAS["experiment_run"])
    rows = [(7, m, h, start + timedelta(seconds=t), v) for m, h, t, v in samples]
    return exp, runs, spark.createDataFrame(rows, SCHEMAS["experiment_event"])


def test_resource_summary_counts_repeats_and_drops_unpaired_samples(spark):
    tables = store(spark, [
        (mon.CPU_USR, "a", 0, 50.0), (mon.CPU_USR, "a", 0, 50.0), (mon.CPU_SYS, "a", 0, 10.0),
        (mon.CPU_USR, "b", 0, None), (mon.CPU_SYS, "b", 0, 30.0), (mon.CPU_USR, "b", 5, 99.0),
        (mon.DISK_READ, "a", 0, 4.0), (mon.DISK_READ, "a", 1, None), (mon.NET_SEND, "a", 0, 1500.0),
        (mon.NET_RECV, "a", 0, 2500.0), (mon.NET_RECV, "a", 1, 9e9)])
    row = mon.run_resource_summary(*tables).first()
    assert (row.hosts, row.samples, row.read_mean, row.write_mean, row.net_peak_kb) == (2, 11, 4.0, None, 2 + 3)
    assert abs(row.cpu_mean - (0.6 + 0.6 + 0.3) / 3) < 1e-12


def test_resource_totals_weigh_values_by_time(spark):
    tables = store(spark, [(mon.CPU_USR, "a", t, v) for t, v in ((0, 100.0), (2, 50.0), (2, 50.0), (3, None), (6, 25.0))])
    row = mon.run_resource_totals(*tables).first()
    assert (row.cpu_s, row.read_bytes) == (2 * 0.5 + 4 * 0.25, None)


def test_engines_are_compared_by_median(spark):
    exp = spark.createDataFrame([(1, "s", "wc.flink.top5"), (2, "s", "wc.spark.top005"), (3, "s", "wc.spark.top10"), (4, "s", "wc.spark.top10\n")], SCHEMAS["experiment"])
    runs = spark.createDataFrame([(i, e, 1, t, 0) for i, (e, t) in enumerate([(1, 100), (1, 300), (2, 400), (2, None), (3, 800), (4, 1)])], SCHEMAS["experiment_run"])
    assert [tuple(r) for r in ex.compare_engines(exp, runs).collect()] == [("s", 5, 2, 1, 200.0, 400.0, 2.0)]
    found = {(r.engine, r.hosts): (r.base_hosts, r.efficiency) for r in ex.scaling_efficiency(exp, runs).collect()}
    assert found == {("flink", 5): (5, 1.0), ("spark", 5): (5, 1.0), ("spark", 10): (5, 0.5)}
