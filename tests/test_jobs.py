"""Jobs that write files: outputs land where asked, reruns replace them, and
the returned rows equal what was written."""

import datetime as dt
import glob
import os

import pytest
from conftest import lines_df
from pyspark.sql import functions as F

from wordloom.plans import generator as gen
from wordloom.plans import results_store
from wordloom.plans import wordcount as wc
from wordloom.sources.sinks import write_lines
from wordloom.sources.tables import SCHEMAS, SchemaMismatch, read_checked


def _specs(spark):
    return spark.createDataFrame(
        [(1, 2, 300, 50, "Uniform", "/gen/one"), (2, 3, 100, 20, "Zipf[1.5]", "/gen/two"),
         (3, 2, 100, 20, "Poisson[2]", "/gen/bad"), (4, 0, 100, 20, "Uniform", "/gen/none")],
        "spec_id long, tasks int, tuples_per_task long, dictionary_size int, "
        "distribution string, output_path string")


def _text_lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part) as fh:
            out.extend(fh.read().splitlines())
    return out


def test_word_generator_job_writes_each_valid_spec(spark, tmp_path):
    root = str(tmp_path / "out")
    words, rejected = gen.word_generator_job(spark, _specs(spark), root)
    assert sorted(r.spec_id for r in rejected.collect()) == [3, 4]
    one = _text_lines(os.path.join(root, "gen/one"))
    two = _text_lines(os.path.join(root, "gen/two"))
    assert len(one) == 600 and len(two) == 300
    by_spec = {s: [r.word for r in words.where(F.col("spec_id") == s).orderBy("id").collect()]
               for s in (1, 2)}
    assert by_spec[1] == one and by_spec[2] == two
    gen.word_generator_job(spark, _specs(spark), root)
    assert len(_text_lines(os.path.join(root, "gen/one"))) == 600


def test_scaleout_counts_sum_to_corpus_size(spark, tmp_path):
    counts = gen.scaleout_generate_and_count(spark, _specs(spark), str(tmp_path / "so"))
    totals = {r.spec_id: r.n for r in counts.groupBy("spec_id").agg(F.sum("count").alias("n")).collect()}
    assert totals == {1: 600}
    assert counts.where(~F.col("word").rlike("^[a-z]{2,14}$")).count() == 0


def test_text_job_lines(spark, tmp_path):
    out = str(tmp_path / "t")
    got = {r.word: r["count"] for r in wc.word_count_text_job(spark, lines_df(spark, ["b a", ""]), out).collect()}
    assert got == {"a": 1, "b": 1, "": 1}
    assert sorted(_text_lines(out)) == ["(,1)", "(a,1)", "(b,1)"]


def test_import_rejects_wrong_types(spark, tmp_path):
    bad = tmp_path / "bad"
    spark.createDataFrame([(1, "s")], "id string, suite string").write.parquet(
        str(bad / "experiment.parquet"))
    with pytest.raises(SchemaMismatch):
        read_checked(spark, str(bad), "experiment")


def test_upsert_keeps_latest_row_per_run(spark, tmp_path):
    table = str(tmp_path / "runs")
    first = spark.createDataFrame([(1, 7, 1, 100, 0), (2, 7, 2, 200, 0)],
                                  "id long, experiment_id long, run int, time long, exit_code int")
    results_store.upsert_runs(spark, first, table)
    again = spark.createDataFrame([(5, 7, 1, 150, 0)], first.schema)
    merged = results_store.upsert_runs(spark, again, table)
    assert sorted(tuple(r) for r in merged.collect()) == [(2, 7, 2, 200, 0), (5, 7, 1, 150, 0)]
    assert spark.read.parquet(table).count() == 2 and os.listdir(tmp_path).count("runs") == 1


def test_a_failed_rerun_leaves_the_old_output(spark, tmp_path):
    path = str(tmp_path / "words")
    broken = spark.range(20).select(F.when(F.col("id") == 19, F.raise_error(F.lit("lost"))).otherwise(F.col("id").cast("string")).alias("line"))
    numbers = lambda n: spark.range(n).selectExpr("string(id) AS line")
    write_lines(numbers(5), "line", path)
    with pytest.raises(Exception, match="lost"):
        write_lines(broken, "line", path)
    assert len(_text_lines(path)) == 5
    write_lines(numbers(7), "line", path)
    assert len(_text_lines(path)) == 7 and spark.read.text(str(tmp_path)).count() == 0  # the spare folder is passed over
    os.rename(path, str(tmp_path / "_words.aside"))  # as if cut short between two moves
    with pytest.raises(Exception, match="lost"):
        write_lines(broken, "line", path)
    assert len(_text_lines(path)) == 7


def test_imported_samples_fill_few_files(spark, tmp_path):
    start = dt.datetime(2026, 9, 1)
    events = spark.range(0, 4000, 1, 8).select(
        F.lit(1).cast("long").alias("experiment_run_id"), F.concat(F.lit("m"), (F.col("id") % 3).cast("string")).alias("name"),
        F.lit("h").alias("host"), (F.lit(start) + F.make_dt_interval(secs=F.col("id"))).alias("v_timestamp"), F.lit(1.0).alias("v_double"))
    for name, df in (("experiment_event", events), ("experiment", spark.createDataFrame([], SCHEMAS["experiment"])),
                     ("experiment_run", spark.createDataFrame([], SCHEMAS["experiment_run"]))):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    store = str(tmp_path / "store")
    for _ in range(2):
        assert results_store.import_results(spark, str(tmp_path), store).count() == 4000
    assert len(glob.glob(f"{store}/experiment_event/name=*/*.parquet")) == 3
