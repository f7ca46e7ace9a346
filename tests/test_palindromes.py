from conftest import lines_df

from wordloom.plans import palindromes as pal

SENTENCES = [
    "top spot 9",
    " step on no pets",
    "never odd or even",
    "1 step on no pets 1",
    "",
    "8                         8",
    "A man, a plan, a canal: Panama",
    "never odd or even",
    "abca",
]


def _ids(df):
    return sorted((r.line_id, r.length) for r in df.collect())


def test_palindromes_default(spark):
    got = _ids(pal.palindromes(lines_df(spark, SENTENCES), keep=("line_id", "line")))
    assert got == [(2, 12), (3, 14), (4, 14), (5, 0), (6, 2), (8, 14)]


def test_longest_keeps_ties_and_repeats(spark):
    got = _ids(pal.longest_palindromes(lines_df(spark, SENTENCES), keep=("line_id", "line")))
    assert got == [(3, 14), (4, 14), (8, 14)]


def test_longest_distinct(spark):
    got = sorted(tuple(r) for r in pal.longest_palindromes(
        lines_df(spark, SENTENCES), distinct=True).collect())
    assert got == [("1 step on no pets 1", 14), ("never odd or even", 14)]


def test_longest_raw_measure(spark):
    got = _ids(pal.longest_palindromes(lines_df(spark, SENTENCES), measure="raw",
                                       keep=("line_id", "line")))
    assert got == [(6, 27)]


def test_longest_alnum_folded(spark):
    got = _ids(pal.longest_palindromes(lines_df(spark, SENTENCES), ignore="non_alnum",
                                       fold_case=True, keep=("line_id", "line")))
    assert got == [(7, 21)]


def test_no_palindrome_gives_no_rows(spark):
    lines = lines_df(spark, [SENTENCES[0], SENTENCES[8]])
    assert pal.longest_palindromes(lines, keep=("line_id", "line")).count() == 0
    row = pal.longest_palindrome_list(lines).collect()[0]
    assert row.length is None and row.lines == []


def test_arg_max_breaks_ties_by_smallest_id(spark):
    row = pal.longest_arg_max(lines_df(spark, SENTENCES)).collect()[0]
    assert (row.line_id, row.length) == (3, 14)


def test_per_file(spark):
    paths = ["/a"] * 4 + ["/b"] * 5
    got = sorted((r.path, r.line_id) for r in pal.longest_per_group(
        lines_df(spark, SENTENCES, paths=paths), "path").collect())
    assert got == [("/a", 3), ("/a", 4), ("/b", 8)]


def test_scores_and_features(spark):
    lines = lines_df(spark, ["ab a", "Aa", "", None])
    scores = sorted(tuple(r) for r in pal.palindrome_scores(lines).collect())
    assert scores == [(1, 3), (2, 0), (3, 0), (4, None)]
    feats = sorted(tuple(r) for r in pal.line_features(lines).collect())
    assert feats[0] == (1, "aba", 3, True) and feats[2] == (3, "", 0, True)
    assert feats[3] == (4, None, None, None)


def test_code_points_tabs_and_case(spark):
    # made-up lines: a combining accent in the middle, tabs, mixed case
    lines = lines_df(spark, ["ab́ba", "\t \t", "Abba", "ab\tba", None])
    plain = _ids(pal.palindromes(lines, keep=("line_id", "line")))
    assert plain == [(1, 5), (2, 2), (4, 5)]
    ws = _ids(pal.palindromes(lines, ignore="whitespace", keep=("line_id", "line")))
    assert ws == [(1, 5), (2, 0), (4, 4)]
    folded = _ids(pal.palindromes(lines, fold_case=True, keep=("line_id", "line")))
    assert folded == [(1, 5), (2, 2), (3, 4), (4, 5)]
