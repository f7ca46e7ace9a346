"""Streaming jobs reach the batch answer, and a restart neither loses nor
repeats input."""

import datetime as dt
import os

from conftest import lines_df
from pyspark.sql import functions as F

from wordloom.plans import palindromes as pal
from wordloom.plans import semordnilaps as sem
from wordloom.plans import wordcount as wc
from wordloom.sources.tables import SCHEMAS
from wordloom.streaming import jobs


def _stage(df, folder, parts):
    """Append the rows as ``parts`` files, in order."""
    lo = df.agg(F.min("line_id")).collect()[0][0]
    n = df.count()
    step = -(-n // parts)
    for i in range(parts):
        rel = F.col("line_id") - lo
        chunk = df.where((rel >= i * step) & (rel < (i + 1) * step))
        chunk.coalesce(1).write.mode("append").parquet(folder)


def test_word_count_survives_restart(spark, tmp_path):
    lines = lines_df(spark, [f"w{i % 7} W{i % 3}, x." if i % 5 else "" for i in range(1, 301)])
    src, ck, sink = (str(tmp_path / d) for d in ("src", "ck", "sink"))
    first = lines.where("line_id <= 150")
    _stage(first, src, 3)
    jobs.run_word_count(spark, src, ck, sink)
    _stage(lines.where("line_id > 150"), src, 3)
    jobs.run_word_count(spark, src, ck, sink)
    got = {r.word: r["count"] for r in jobs.read_word_count(spark, sink).collect()}
    want = {r.word: r["count"] for r in wc.word_count(lines).collect()}
    assert got == want


def test_longest_palindrome_stream(spark, tmp_path):
    texts = ["ab a", "x", "abc cba", "zz", "abc  cba", "q"] * 5
    lines = lines_df(spark, texts)
    src, ck, sink = (str(tmp_path / d) for d in ("src", "ck", "sink"))
    _stage(lines, src, 4)
    jobs.run_longest_palindrome(spark, src, ck, sink)
    got = sorted(r.line_id for r in jobs.read_longest_palindrome(spark, sink).collect())
    want = sorted(r.line_id for r in pal.longest_palindromes(lines, keep=("line_id", "line")).collect())
    assert got == want


def test_semordnilap_count_stream(spark, tmp_path):
    texts = ["13", "5 77", "31", "135", "9 9", "531 1357"]
    lines = lines_df(spark, texts)
    src, ck, sink = (str(tmp_path / d) for d in ("src", "ck", "sink"))
    _stage(lines, src, 6)
    jobs.run_semordnilap_count(spark, src, ck, sink)
    got = jobs.read_semordnilap_count(spark, sink).collect()[0].n
    assert got == sem.count_semordnilaps(lines).collect()[0].n == 7


def test_event_ingest_dedups_across_restart(spark, tmp_path):
    t = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "m", "h", t + dt.timedelta(seconds=i % 4), float(i % 4)) for i in range(12)]
    ev = spark.createDataFrame(rows, "experiment_run_id long, name string, host string, "
                                     "v_timestamp timestamp, v_double double")
    src, ck, sink = (str(tmp_path / d) for d in ("src", "ck", "sink"))
    ev.limit(6).coalesce(1).write.mode("append").parquet(src)
    before = spark.conf.get(jobs.STATE_STORE)
    jobs.run_event_ingest(spark, src, ck, sink)
    assert spark.conf.get(jobs.STATE_STORE) == before
    ev.coalesce(1).write.mode("append").parquet(src)
    jobs.run_event_ingest(spark, src, ck, sink)
    assert jobs.read_event_table(spark, sink).count() == 4
    assert os.path.isdir(os.path.join(sink, "_spark_metadata"))


def test_event_ingest_looks_each_sample_up_once(spark, tmp_path):
    start = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "m", "h", start + dt.timedelta(seconds=i), None) for i in range(50)]
    src, ck, sink = (str(tmp_path / d) for d in ("src", "ck", "sink"))
    spark.createDataFrame(rows, SCHEMAS["experiment_event"]).coalesce(1).write.parquet(src)
    state = jobs.run_event_ingest(spark, src, ck, sink).recentProgress[0]["stateOperators"][0]
    assert state["customMetrics"]["rocksdbGetCount"] == state["customMetrics"]["rocksdbPutCount"] == 50
    assert spark.conf.get(jobs.COUNT_STATE_ROWS, None) is None


def test_semordnilap_count_survives_restart(spark, tmp_path):
    texts = ["13 7", "55 90", "31", "135 0135", "9", "531 1357", "7531"]
    lines = lines_df(spark, texts)
    src, ck, sink = (str(tmp_path / d) for d in ("src", "ck", "sink"))
    _stage(lines.where("line_id <= 3"), src, 3)
    jobs.run_semordnilap_count(spark, src, ck, sink)
    early = jobs.read_semordnilap_count(spark, sink).collect()[0].n
    _stage(lines.where("line_id > 3"), src, 2)
    jobs.run_semordnilap_count(spark, src, ck, sink)
    final = jobs.read_semordnilap_count(spark, sink).collect()[0].n
    assert early <= final == sem.count_semordnilaps(lines).collect()[0].n


def test_cpu_windows_final_and_open(spark, tmp_path):
    t = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    usr = "dstat_total_cpu_usage:usr"
    rows = [(1, usr, "h", t + dt.timedelta(minutes=m, seconds=s), float(m))
            for m in range(0, 600, 7) for s in (0, 30)]
    ev = spark.createDataFrame(rows, "experiment_run_id long, name string, host string, "
                                     "v_timestamp timestamp, v_double double")
    src, ck, sink = (str(tmp_path / d) for d in ("src", "ck", "sink"))
    for lo in range(0, 600, 200):
        ev.where(F.col("v_double").between(lo, lo + 199)).coalesce(1).write.mode("append").parquet(src)
    jobs.run_cpu_minute_windows(spark, src, ck, sink, lateness="1 hour")
    got = jobs.read_cpu_minute_windows(spark, sink, src)
    assert got.count() == len(range(0, 600, 7))
    assert {r.samples for r in got.collect()} == {2}
    final = spark.read.parquet(sink).count()
    assert 0 < final < got.count()
    os.rename(f"{sink}-watermark", f"{sink}-lost")  # as if the run had been stopped before it was kept
    assert jobs.read_cpu_minute_windows(spark, sink, src).count() == len(range(0, 600, 7))
    jobs.run_cpu_minute_windows(spark, src, ck, sink, lateness="1 hour")  # nothing new
    assert jobs.read_cpu_minute_windows(spark, sink, src).count() == len(range(0, 600, 7))


def test_outputs_are_folded_together(spark, tmp_path):
    lines = lines_df(spark, [f"w{i % 5} v{i}" for i in range(1, 41)])
    src, ck, sink = (str(tmp_path / d) for d in ("src", "ck", "sink"))
    _stage(lines, src, 20)
    jobs.run_word_count(spark, src, ck, sink)
    assert len(os.listdir(sink)) <= 17
    got = {r.word: r["count"] for r in jobs.read_word_count(spark, sink).collect()}
    assert got == {r.word: r["count"] for r in wc.word_count(lines).collect()}


def test_run_bounds_are_one_table_after_each_batch(spark, tmp_path):
    start = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    src, ck, sink = (str(tmp_path / d) for d in ("src", "ck", "sink"))
    for run, second in ((1, 50), (2, 10), (1, 20), (1, 90)):
        spark.createDataFrame([(run, "dstat_total_cpu_usage:usr", "h", start + dt.timedelta(seconds=second), None)],
                              SCHEMAS["experiment_event"]).coalesce(1).write.mode("append").parquet(src)
        jobs.run_run_bounds(spark, src, ck, sink)
    want = [(1, 20, 90), (2, 10, 10)]
    seconds = lambda rows: sorted((r.experiment_run_id, r.t_min.second + 60 * r.t_min.minute,
                                   r.t_max.second + 60 * r.t_max.minute) for r in rows.collect())
    assert seconds(jobs.read_run_bounds(spark, sink)) == want
    assert want in [seconds(spark.read.parquet(f"{sink}/{part}")) for part in os.listdir(sink)]


def test_run_bounds_keep_nothing_besides_their_table(spark, tmp_path):
    start = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    rows = [(i % 3, "dstat_total_cpu_usage:usr", "h", start + dt.timedelta(seconds=i), None) for i in range(30)]
    src, ck, sink = (str(tmp_path / d) for d in ("src", "ck", "sink"))
    spark.createDataFrame(rows, SCHEMAS["experiment_event"]).repartition(2).write.parquet(src)
    assert all(not batch["stateOperators"] for batch in jobs.run_run_bounds(spark, src, ck, sink).recentProgress)
    got = {r.experiment_run_id: (r.t_max - r.t_min).seconds for r in jobs.read_run_bounds(spark, sink).collect()}
    assert got == {0: 27, 1: 27, 2: 27}
