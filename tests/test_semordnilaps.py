from conftest import lines_df

from wordloom.plans import semordnilaps as sem

NUMBERS = ["135 531 135 47", "9 9 77 12 21", "", "1357 3355 1231 1321"]


def test_count_and_list(spark):
    lines = lines_df(spark, NUMBERS)
    assert sem.count_semordnilaps(lines).collect()[0].n == 6
    got = sorted(r.token for r in sem.semordnilaps(lines).collect())
    assert got == ["1231", "1321", "135", "531", "77", "9"]


def test_classes(spark):
    got = sorted(tuple(r) for r in sem.reversal_classes(lines_df(spark, NUMBERS)).collect())
    assert got == [("1231", False, 2, 2), ("135", False, 2, 3), ("77", True, 1, 1), ("9", True, 1, 2)]


def test_pairs(spark):
    got = {r.token: r.pair_count for r in sem.semordnilap_pairs(lines_df(spark, NUMBERS)).collect()}
    assert got == {"135": 2, "531": 2, "9": 4, "77": 1, "1231": 1, "1321": 1}


def test_leading_zeros_and_numeric_mode(spark):
    # tokens: 013 31 7a 3 14 00; '3' is its own reversal in both modes
    lines = lines_df(spark, ["013 31 7a 3.14 00"])
    assert sem.count_semordnilaps(lines).collect()[0].n == 1
    assert sem.count_semordnilaps(lines, numeric=True).collect()[0].n == 3


def test_numeric_reversal_bounds(spark):
    lines = lines_df(spark, ["120 99999999999999999999 1000000000000000099"])
    got = {r.token: (r.value, r.reversed_value) for r in sem.numeric_reversals(lines).collect()}
    assert got["120"] == (120, 21)
    assert got["99999999999999999999"] == (None, None)
    assert got["1000000000000000099"] == (1000000000000000099, None)


def test_per_file_keeps_files_without_matches(spark):
    lines = lines_df(spark, ["13 31", "15"], paths=["/a", "/b"])
    got = sorted(tuple(r) for r in sem.count_semordnilaps_per_group(lines, "path").collect())
    assert got == [("/a", 2), ("/b", 0)]


def test_formulations_agree(spark):
    """Occurrence rows of qualifying tokens match the distinct list."""
    lines = lines_df(spark, NUMBERS)
    occ = {r.token for r in sem.tokens_with_reversal(lines).collect()}
    listed = {r.token for r in sem.semordnilaps(lines).collect()}
    assert occ == listed
