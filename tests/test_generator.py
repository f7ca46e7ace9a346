import re

from pyspark.sql import functions as F

from wordloom.functions.ranhash import MUL_1, ADD_1, MUL_2, TWO_POW_MINUS_64
from wordloom.plans import generator as gen


def uniform_exact(n: int) -> float:
    """The same draw computed with Python integers, for checks on the driver."""
    mask = (1 << 64) - 1

    def signed(v: int) -> int:
        v &= mask
        return v - (1 << 64) if v >> 63 else v

    def sar(v: int, b: int) -> int:
        return signed(v) >> b

    x = signed(n)
    x = signed(x * MUL_1 + ADD_1)
    x = signed(x ^ sar(x, 21))
    x = signed(x ^ (x << 37))
    x = signed(x ^ sar(x, 4))
    x = signed(x * MUL_2)
    x = signed(x ^ (x << 20))
    x = signed(x ^ sar(x, 41))
    x = signed(x ^ (x << 5))
    return float(x) * TWO_POW_MINUS_64 + 0.5


def _specs(spark, rows):
    return spark.createDataFrame(
        rows, "spec_id long, tasks int, tuples_per_task long, dictionary_size int, "
              "distribution string, output_path string")


def test_draws_match_integer_arithmetic(spark):
    rows = gen.uniform_draws(spark, 3000, tasks=3).collect()
    assert all(r.u == uniform_exact(gen.DEFAULT_SEED + r.position) for r in rows)
    assert all(0.0 <= r.u < 1.0 for r in rows)


def test_draws_do_not_depend_on_partitioning(spark):
    a = gen.uniform_draws(spark, 1000, tasks=1).orderBy("position").collect()
    b = gen.uniform_draws(spark, 1000, tasks=8).orderBy("position").collect()
    assert a == b


def test_filter_above_draws_finishes(spark):
    n = gen.uniform_draws(spark, 20000).where("u < 0.5").count()
    assert 9000 < n < 11000


def test_dictionary_words(spark):
    words = gen.dictionary(spark, 500).orderBy("word_id").collect()
    assert [w.word_id for w in words] == list(range(500))
    assert all(re.fullmatch("[a-z]{2,14}", w.word) for w in words)
    prefix = gen.dictionary(spark, 50).orderBy("word_id").collect()
    assert prefix == words[:50]


def test_validation(spark):
    specs = _specs(spark, [
        (1, 4, 250, 100, "Uniform", "/o/1"), (2, 4, 250, 100, "Binomial[0.5]", "/o/2"),
        (3, 4, 250, 100, "Zipf[1.0]", "/o/3"), (4, 4, 250, 100, "Binomial[.5]", "/o/4"),
        (5, 0, 250, 100, "Uniform", "/o/5"), (6, 4, 250, 100, "Uniform ", "/o/6"),
        (7, 4, 250, 0, "Uniform", "/o/7"), (8, 4, 250, 100, None, "/o/8"),
        (9, 4, 250, 100, "Binomial[1]", "/o/9"), (10, 4, 250, 100, "zipf[1.5]", "/o/10"),
    ])
    ok = sorted(s.spec_id for s in gen.spec_list(specs))
    assert ok == [1, 2, 3, 9]
    assert gen.rejected_specs(specs).count() == 6


def test_generate_small_specs(spark):
    specs = _specs(spark, [(1, 4, 250, 100, "Uniform", "/o/1"), (2, 4, 250, 100, "Binomial[0.5]", "/o/2"),
                           (3, 4, 250, 100, "Zipf[1.0]", "/o/3")])
    words = gen.generate_words(spark, specs)
    counts = {r.spec_id: r["count"] for r in words.groupBy("spec_id").count().collect()}
    assert counts == {1: 1000, 2: 1000, 3: 1000}
    assert words.where(~F.col("word").rlike("^[a-z]{2,14}$")).count() == 0


def test_same_rows_for_any_task_count(spark):
    one = _specs(spark, [(1, 1, 1000, 100, "Zipf[1.5]", "/o")])
    eight = _specs(spark, [(1, 8, 125, 100, "Zipf[1.5]", "/o")])
    a = gen.generate_words(spark, one).orderBy("id").collect()
    b = gen.generate_words(spark, eight).orderBy("id").collect()
    assert a == b


def _inverse_cdf(u, probs):
    acc = 0.0
    for i, p in enumerate(probs):
        acc += p
        if acc >= u:
            return i
    return len(probs) - 1


def test_zipf_ids_match_binary_search(spark):
    k, s = 50, 1.2
    w = [(r + 1) ** -s for r in range(k)]
    probs = [x / sum(w) for x in w]
    spec = gen.Spec(1, 2, 2000, k, "zipf", s)
    got = {r.position: r.word_id for r in gen.sample_ids(spark, spec).collect()}
    draws = {r.position: r.u for r in gen.uniform_draws(spark, 2000).collect()}
    for pos, u in draws.items():
        assert got[pos] == _inverse_cdf(u, probs)


def test_binomial_edge_clamps_to_zero(spark):
    spec = gen.Spec(1, 1, 3000, 3, "binomial", 0.1)
    ids = gen.sample_ids(spark, spec)
    assert ids.count() == 3000
    got = {r.word_id for r in ids.collect()}
    assert got <= {0, 1}


def test_distribution_check_sums(spark):
    specs = _specs(spark, [(1, 2, 500, 20, "Binomial[0.3]", "/o")])
    rows = gen.distribution_check(spark, specs).collect()
    assert len(rows) == 20
    assert sum(r.observed for r in rows) == 1000
    assert abs(sum(r.expected for r in rows) - 1000) < 1e-6
    assert [r.expected for r in rows if r.word_id == 19] == [0.0]


def test_dictionary_matches_integer_arithmetic(spark):
    seed = gen.DEFAULT_SEED
    want = []
    for w in range(40):
        n = 2 + int(13 * uniform_exact(seed + 27 * w))
        want.append("".join(chr(97 + int(26 * uniform_exact(seed + 27 * w + j)))
                            for j in range(1, n + 1)))
    got = [r.word for r in gen.dictionary(spark, 40).orderBy("word_id").collect()]
    assert got == want


def test_binomial_ids_match_exact_cdf(spark):
    from math import comb
    k, p = 40, 0.3
    n = k - 1
    probs = [comb(n, v) * p ** v * (1 - p) ** (n - v) for v in range(n + 1)]
    spec = gen.Spec(1, 2, 3000, k, "binomial", p)
    got = {r.position: r.word_id for r in gen.sample_ids(spark, spec).collect()}
    for pos in range(1, 3001):
        u = uniform_exact(gen.DEFAULT_SEED + pos)
        assert got[pos] == max(_inverse_cdf(u, probs) - 1, 0)


def test_many_specs_equal_each_spec_alone(spark):
    specs = [gen.Spec(1, 2, 700, 30, "uniform", None), gen.Spec(2, 3, 500, 40, "zipf", 1.1),
             gen.Spec(3, 1, 300, 25, "binomial", 0.4), gen.Spec(4, 4, 200, 10, "uniform", None)]
    together = sorted(tuple(r) for r in gen.sample_ids_many(spark, specs).collect())
    alone = sorted(tuple(r) for s in specs for r in gen.sample_ids(spark, s).collect())
    assert together == alone and len(together) == 1700
    assert {r[1] for r in together if r[0] == 2} == set(range(1, 501))
