"""Physical-plan checks: no Cartesian products, no per-row Python, filters
reach the Parquet scan."""

import os
import re

import pytest

from wordloom import catalog
from wordloom.plans.monitoring import cluster_load, cpu_profile, dedup_events
from wordloom.sources.tables import SCHEMAS, read_table

QUERIES = [
    "word_count_no_empty", "top_words", "word_totals", "tokenize_lines", "shared_vocabulary",
    "longest_palindrome_job", "longest_palindromes_alnum", "longest_palindrome_per_file",
    "longest_palindrome_list", "longest_line_arg_max", "odd_semordnilap_job", "odd_semordnilaps",
    "reversal_classes", "reversal_pairs", "tokens_with_reversal", "semordnilap_count_per_file",
    "uniform_draws", "random_dictionary", "sample_zipf_ids", "sample_binomial_ids",
    "generate_words", "generated_distribution_check", "runtime_report", "runtime_stats_report",
    "slowest_runs", "run_dedup_latest", "join_runs_events", "metric_bounds", "cpu_profile_export",
    "network_profile_export", "profile_extents", "run_resource_summary", "host_cpu_stragglers",
    "event_dedup", "cpu_minute_rollup", "approx_cpu_quantiles", "approx_top_words",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_cartesian_product_or_python(spark, data_dir, name):
    df = getattr(catalog, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan or name in ("top_words", "slowest_runs")
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_metric_filter_reaches_the_scan(spark, data_dir):
    df = catalog.profile_extents(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    pushed = next(line for line in plan.splitlines() if "v_timestamp" in line and "FileScan" in line).split("PushedFilters: ")[1]
    assert "In(name, [dstat_total_cpu_usage:sys,dstat_total_cpu_usage:usr])" in pushed


def test_a_union_moves_no_rows(spark, data_dir):
    assert "Exchange" not in _plan(catalog.combined_corpus(spark, os.path.join(data_dir, "sf0.001")))


def test_resource_summary_reads_the_samples_once(spark, data_dir):
    df = catalog.run_resource_summary(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("v_timestamp#") and len([line for line in plan.splitlines() if "Relation" in line and "v_double" in line]) == 1


def test_pairing_two_metrics_scans_the_samples_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    tables = [read_table(spark, root, t) for t in ("experiment", "experiment_run", "experiment_event")]
    df = cpu_profile(*tables)
    df.collect()  # the final plan is known only then
    final = _plan(df).split("Initial Plan")[0]
    assert len([line for line in final.splitlines() if "FileScan" in line and "v_timestamp" in line]) == 1
    assert "ReusedExchange" in final


def test_repeats_are_dropped_after_the_samples_are_dealt_out(spark):
    plan = _plan(dedup_events(spark.createDataFrame([], SCHEMAS["experiment_event"])))
    grouping, dealing = plan.rindex("HashAggregate"), plan.index("Exchange")
    assert grouping < dealing  # plans are printed from the last step to the first


@pytest.mark.parametrize("of", [cluster_load, cpu_profile])
def test_samples_of_a_long_run_do_not_meet_in_one_task(spark, tmp_path, of):
    tables = []
    for name in ("experiment", "experiment_run", "experiment_event"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
        tables.append(read_table(spark, str(tmp_path), name))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if the tables were large
    try:
        plan = _plan(of(*tables))
    finally:
        spark.conf.set(limit, before)
    assert not re.search(r"SortMergeJoin(\(.*?\))? \[(experiment_)?run_id", plan)
