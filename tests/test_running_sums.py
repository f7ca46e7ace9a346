"""Running sums over blocks, and corpora drawn from word counts."""

import os
import random

import pytest
from pyspark.sql import functions as F
from test_generator import uniform_exact

from wordloom.operators.ordered import in_ranges, with_running_sum
from wordloom.operators.ranking import first_per_group
from wordloom.plans import generator as gen
from wordloom.plans.resampling import resample_words, resampled_corpus_job


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_sums_of_doubles_follow_the_order(spark, block):
    rng = random.Random(0)
    values = [rng.random() ** 9 for _ in range(500)]
    df = spark.createDataFrame([(g, i, v) for i, v in enumerate(values) for g in "ab"], "g string, i long, v double").repartition(5)
    rows = with_running_sum(df.withColumn("block", F.expr(f"i div {block}")), "v", ["i"], block="block", by=["g"]).orderBy("g", "i").collect()
    assert len(rows) == 1000
    for group in (rows[:500], rows[500:]):
        assert group[0].below == 0 and all(a.upto == b.below for a, b in zip(group, group[1:]))
        assert {r.total for r in group} == {group[-1].upto}
        assert [r.upto for r in group] == pytest.approx([sum(values[: i + 1]) for i in range(500)])


def test_ranges_keep_the_order(spark):
    df = spark.createDataFrame([(i * 7 % 100, "x") for i in range(100)], "i long, s string")
    ranges = in_ranges(df, [F.desc("i")]).groupBy("block").agg(F.min("i").alias("lo"), F.max("i").alias("hi")).orderBy("block").collect()
    assert all(a.lo > b.hi for a, b in zip(ranges, ranges[1:])) and len(ranges) >= 1


def test_first_rows_of_each_group(spark):
    df = spark.createDataFrame([("big" if i % 10 else "small", i % 50, i) for i in range(1000)], "g string, v int, i int")
    found = first_per_group(df, ["g"], [F.desc("v"), "i"], 4).collect()
    for group in ("big", "small"):
        rows = sorted((r for r in df.collect() if r.g == group), key=lambda r: (-r.v, r.i))[:4]
        assert sorted((r["rank"], r.i) for r in found if r.g == group) == [(k + 1, r.i) for k, r in enumerate(rows)]


COUNTS = {"the": 40, "of": 25, "fox": 9, "dog": 9, "ibis": 2, "emu": 1, "yak": 1, "ant": 1}


def expected_words(factor, seed):
    row = [w for w, n in sorted(COUNTS.items(), key=lambda x: (-x[1], x[0])) for _ in range(n)]
    point = lambda i: max(1, -int(-uniform_exact(seed + i) * len(row) // 1))
    return [(i, row[point(i) - 1]) for i in range(1, factor * len(row) + 1)]


@pytest.mark.parametrize("stretches", [1 << 21, 8, 1])
def test_resampled_words(spark, stretches):
    counts = spark.createDataFrame(list(COUNTS.items()), "word string, count long").repartition(3)
    assert sorted(map(tuple, resample_words(counts, 20, 5, stretches).collect())) == expected_words(20, 5)


def test_resampled_corpus_is_written(spark, tmp_path):
    counts = spark.createDataFrame(list(COUNTS.items()), "word string, count long")
    path = str(tmp_path / "corpus")
    for factor in (30, 10):  # the second run replaces the first
        corpus = resampled_corpus_job(counts, path, factor)
        lines = sorted(r.value for r in spark.read.text(path).collect())
        assert lines == sorted(r.word for r in corpus.collect()) and len(lines) == factor * sum(COUNTS.values())
        assert all(name.endswith(".gz") for name in os.listdir(path) if name.startswith("part-"))
    assert resampled_corpus_job(counts.limit(0), path).collect() == [] and spark.read.text(path).count() == 0


def test_large_dictionaries_are_summed_in_blocks(spark, monkeypatch):
    specs = [gen.Spec(1, 2, 2000, 500, "zipf", 1.1), gen.Spec(2, 2, 2000, 300, "binomial", 0.4), gen.Spec(3, 1, 50, 1, "zipf", 1.0)]
    whole = sorted(map(tuple, gen.sample_ids_many(spark, specs).collect()))
    monkeypatch.setattr(gen, "SUM_BLOCK", 16)
    assert sorted(map(tuple, gen.sample_ids_many(spark, specs).collect())) == whole and len(whole) == 4050
