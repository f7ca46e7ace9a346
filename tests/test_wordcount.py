from conftest import lines_df

from wordloom.plans import wordcount as wc


def _counts(df):
    return {r.word: r["count"] for r in df.collect()}


def test_java_split_rules(spark):
    lines = lines_df(spark, ["The cat, the hat. ", "", " cat_1 café", "...", None])
    got = _counts(wc.word_count(lines))
    assert got == {"the": 2, "cat": 1, "hat": 1, "cat_1": 1, "caf": 1, "": 2}


def test_empty_tokens_dropped(spark):
    lines = lines_df(spark, ["The cat, the hat. ", "", " cat_1 café", "..."])
    got = _counts(wc.word_count(lines, keep_empty=False))
    assert "" not in got and got["the"] == 2


def test_positions_count_leading_empty_token(spark):
    lines = lines_df(spark, [" a b.", "x", "..", ""])
    rows = sorted(tuple(r) for r in wc.tokenize_lines(lines).collect())
    assert rows == [(1, 1, ""), (1, 2, "a"), (1, 3, "b"), (2, 1, "x"), (4, 1, "")]


def test_top_words_keeps_ties(spark):
    lines = lines_df(spark, ["a a a b b c c d e"])
    got = sorted((r.word, r["count"], r["rank"]) for r in wc.top_words(lines, 2).collect())
    assert got == [("a", 3, 1), ("b", 2, 2), ("c", 2, 2)]


def test_totals_of_empty_input(spark):
    lines = lines_df(spark, ["...", None])
    row = wc.word_totals(lines).collect()[0]
    assert (row.tokens, row.words, row.min_count, row.max_count) == (0, 0, None, None)


def test_word_count_job_round_trip(spark, tmp_path):
    lines = lines_df(spark, ["A b", "", "b"])
    out = str(tmp_path / "wc")
    got = _counts(wc.word_count_job(spark, lines, out))
    assert got == {"a": 1, "b": 2, "": 1}
    text = sorted(r.value for r in spark.read.text(out).collect())
    assert text == [",1", "a,1", "b,2"]


def test_odd_lines(spark):
    # made-up lines: CR endings, tabs, Cyrillic, a decomposed accent and the
    # Kelvin sign, which lower-cases to an ASCII k
    lines = lines_df(spark, ["Foo\r", "\t\tbar\tbaz ", "привет мир", "café x", "K9", "   "])
    got = {r.word: r["count"] for r in wc.word_count(lines).collect()}
    assert got == {"foo": 1, "": 1, "bar": 1, "baz": 1, "cafe": 1, "x": 1, "k9": 1}
