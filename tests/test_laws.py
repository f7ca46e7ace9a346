"""Laws that tie queries together, checked on the sf0.01 tables."""

import os

import pytest
from pyspark.sql import functions as F

from wordloom import catalog


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _pairs(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_per_file_counts_sum_to_corpus_counts(spark, root):
    per_file = catalog.word_count_per_file(spark, root).groupBy("word").agg(F.sum("count").alias("c"))
    assert _pairs(per_file, "word", "c") == _pairs(catalog.word_count_no_empty(spark, root), "word", "count")


def test_histogram_sums_to_palindromic_rows(spark, root):
    total = catalog.palindrome_length_histogram(spark, root).agg(F.sum("lines")).collect()[0][0]
    assert total == catalog.palindromic_lines(spark, root).count()


def test_semordnilap_answers_agree(spark, root):
    n = catalog.odd_semordnilap_job(spark, root).collect()[0].n
    assert catalog.odd_semordnilaps(spark, root).count() == n
    assert catalog.reversal_classes(spark, root).agg(F.sum("members")).collect()[0][0] == n
    listed = {(r.token, r.reversed) for r in catalog.odd_semordnilaps(spark, root).collect()}
    assert all((b, a) in listed for a, b in listed)


def test_longest_answers_agree(spark, root):
    rows = catalog.longest_palindrome_job(spark, root).collect()
    tied = catalog.longest_palindrome_list(spark, root).collect()[0]
    assert sorted(r.line for r in rows) == tied.lines
    best = catalog.longest_line_arg_max(spark, root).collect()[0]
    assert best.line_id == min(r.line_id for r in rows)
    streamed_free = catalog.longest_palindromes_distinct(spark, root).collect()
    assert {r.line for r in streamed_free} == {r.line for r in rows}


def test_text_job_equals_csv_job(spark, root):
    a = _pairs(catalog.word_count_job(spark, root), "word", "count")
    b = _pairs(catalog.word_count_text_job(spark, root), "word", "count")
    assert a == b and sum(a.values()) == catalog.word_totals(spark, root).collect()[0].tokens
