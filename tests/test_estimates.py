"""Approximate answers checked against exact ones computed by brute force."""

import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordloom import catalog
from wordloom.plans import wordcount as wc
from wordloom.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def exact_counts(spark, root):
    lines = read_table(spark, root, "prose_lines")
    return {r.word: r["count"] for r in wc.word_count(lines, keep_empty=False).collect()}


def test_approx_distinct_words_within_5_percent(spark, root, exact_counts):
    est = catalog.approx_distinct_words(spark, root).collect()[0].n_estimate
    assert abs(est - len(exact_counts)) <= 0.05 * len(exact_counts)


def test_approx_top_words_bounds(spark, root, exact_counts):
    rows = catalog.approx_top_words(spark, root).collect()
    n = sum(exact_counts.values())
    c20 = sorted(exact_counts.values(), reverse=True)[19]
    got = {r.word: r.count_estimate for r in rows}
    assert len(rows) <= 40
    for w, e in got.items():
        assert abs(e - exact_counts[w]) <= 0.001 * n
        assert exact_counts[w] >= c20 - 0.002 * n
    for w, c in exact_counts.items():
        if c > c20 + 0.002 * n:
            assert w in got


def test_sampled_counts_are_reproducible_and_close(spark, root, exact_counts):
    a = {r.word: r.count_estimate for r in catalog.sampled_word_count(spark, root).collect()}
    b = {r.word: r.count_estimate for r in catalog.sampled_word_count(spark, root).collect()}
    assert a == b
    top = max(exact_counts, key=exact_counts.get)
    assert abs(a[top] - exact_counts[top]) <= 0.1 * exact_counts[top]


def test_zipf_fit_matches_brute_force(spark, root, exact_counts):
    row = catalog.zipf_exponent_fit(spark, root).collect()[0]
    counts = np.array(sorted(exact_counts.values(), reverse=True), dtype=float)
    ranks = np.arange(1, len(counts) + 1, dtype=float)
    a = float((counts * np.log(ranks)).sum())
    n = counts.sum()

    def loglik(s):
        return -s * a - n * math.log(float((ranks ** -s).sum()))

    lo, hi = 0.0, 20.0
    for _ in range(200):
        m1, m2 = lo + (hi - lo) / 3, hi - (hi - lo) / 3
        if loglik(m1) < loglik(m2):
            lo = m1
        else:
            hi = m2
    assert row.words == len(counts) and row.tokens == int(n)
    assert abs(row.s - (lo + hi) / 2) < 1e-6


def test_cpu_quantile_rank_bounds(spark, root):
    got = catalog.approx_cpu_quantiles(spark, root).collect()
    ev = read_table(spark, root, "experiment_event").where(
        (F.col("name") == "dstat_total_cpu_usage:usr") & F.col("v_double").isNotNull())
    values = {}
    for r in ev.select("host", "v_double").collect():
        values.setdefault(r.host, []).append(r.v_double)
    for r in got:
        vals = np.array(values[r.host])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            smaller = (vals < v).sum()
            at_most = (vals <= v).sum()
            assert smaller <= q * len(vals) + 0.01 * len(vals)
            assert at_most >= q * len(vals) - 0.01 * len(vals)


def test_approx_distinct_odd_tokens_within_5_percent(spark, root):
    tokens = {t for r in read_table(spark, root, "number_lines").select("line").collect() for t in re.split("[^A-Za-z0-9_]+", r.line or "")
              if re.fullmatch("[0-9]+", t) and t[-1] in "13579"}
    found = catalog.approx_distinct_odd_tokens(spark, root).collect()[0].n_estimate
    assert abs(found - len(tokens)) <= 0.05 * len(tokens)


def test_runtime_quantiles_are_near_the_exact_ranks(spark, root):
    exp, runs = (read_table(spark, root, t) for t in ("experiment", "experiment_run"))
    times = {}
    for r in runs.join(exp.select(F.col("id").alias("experiment_id"), "suite", "name"), "experiment_id").where("time IS NOT NULL").collect():
        times.setdefault((r.suite, r.name), []).append(r.time)
    rows = catalog.approx_runtime_quantiles(spark, root).collect()
    assert {(r.suite, r.name) for r in rows} == set(times)
    for r in rows:
        held = np.array(times[r.suite, r.name])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (held < v).sum() <= 1.01 * q * len(held) and (held <= v).sum() >= 0.99 * q * len(held) - 1e-9
