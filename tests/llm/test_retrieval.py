"""Fingerprints, ranked search and hard negatives against plain calculations. All texts are made up."""

import os
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from wordloom.llm import queries
from wordloom.llm.fingerprints import fingerprint, hex_digits, likeness
from wordloom.llm.negatives import hard_negatives
from wordloom.llm.residues import ResidueProduct
from wordloom.llm.search import best_texts, search


def shingles(text, n=5):
    words = text.lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}


def test_likeness_estimates_common_shingles(spark):
    rng = random.Random(0)
    rows = []
    for size in (6, 40, 150, 1500):
        for share in (0.0, 0.02, 0.1):
            for _ in range(25):
                a = [str(rng.randrange(10_000)) for _ in range(size)]
                b = [w if rng.random() >= share else "new" + w for w in a]
                rows.append((size, " ".join(a), "\n".join(b).upper()))
    df = spark.createDataFrame(rows, "size int, a string, b string")
    found = [r[0] for r in df.select(likeness(fingerprint("a"), fingerprint("b"))).collect()]
    true = [len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) for _, a, b in rows]
    errors = np.array(found) - true
    assert abs(errors.mean()) < 0.01 and np.sqrt((errors**2).mean()) < 0.035 and abs(errors).max() < 0.15
    assert all(f == 1 for f, t in zip(found, true) if t == 1)


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", " \t", "one", "One ", "a b c", "a b c d e f", "word " * 50_000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, code string")
    marks = [r[0] for r in df.orderBy("id").select(hex_digits(fingerprint("text"))).collect()]
    assert all(len(m) == 256 for m in marks)
    assert marks[0] == marks[1] == marks[2] and marks[3] == marks[4]
    assert len(set(marks)) == 5
    assert df.limit(0).select(fingerprint("text")).collect() == []


def test_search_equals_sql(spark, data_dir):
    for scale in ("sf0.001", "odd"):
        folder = os.path.join(data_dir, scale)
        if not os.path.isdir(folder):
            continue
        con = duckdb.connect()
        for table in ("documents", "benchmark"):
            con.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        if con.execute("SELECT count(*) > count(DISTINCT item_id) FROM benchmark").fetchall()[0][0]:
            continue  # the SQL joins items that share an id
        expected = con.execute(queries.BENCHMARK_SEARCHES_SQL).fetchall()
        assert sorted(map(tuple, queries.benchmark_searches(spark, folder).collect())) == sorted(expected)


def test_search_of_odd_rows(spark):
    texts = ["red fox", "RED fox!", "red fox", None, "", "fox " * 3000, "blue sky", "käse red", "Käse KÄSE"]
    docs = spark.createDataFrame([(i if i != 2 else None, t, 1.0, "x") for i, t in enumerate(texts)], "doc_id long, text string, n double, terms string")
    items = spark.createDataFrame([("a", "red fox"), ("b", None), ("c", ""), ("d", "nothing known"), ("e", "käse"), ("e", "sky sky")], "item_id string, text string")
    for block_items in (100, 2):
        found = search(docs, "doc_id", "text", items, "item_id", "text", count=3, block_items=block_items).collect()
        assert sorted((r.item_id, r["rank"], -1 if r.id is None else r.id) for r in found) == [
            ("a", 1, 0), ("a", 2, 1), ("a", 3, -1), ("e", 1, 6), ("e", 1, 7), ("e", 2, 8)]
    assert search(docs.limit(0), "doc_id", "text", items, "item_id", "text").collect() == []
    assert search(docs, "doc_id", "text", items.limit(0), "item_id", "text").collect() == []


def test_reading_from_the_top_settles_all_scores():
    rng = np.random.default_rng(0)
    for trial in range(200):
        gains = rng.integers(0, 4 if trial % 2 else 10**6, (6, 50)) * (rng.random((6, 50)) < 0.4)
        lists = []
        for line in gains:
            rows = np.flatnonzero(line)
            rows = rows[np.argsort(-line[rows], kind="stable")]
            lists.append((rows, line[rows]))
        found, scores = best_texts([x for x in lists if len(x[0])], 50, 5, 0)
        true = gains.sum(axis=0)
        least = max(1, np.sort(true)[-5])
        assert set(np.flatnonzero(true >= least)) <= set(found)
        assert (scores == true[found]).all()


@pytest.mark.parametrize("width, size", [(3, 5), (64, 256), (64, 10**5), (9000, 1000), (1, 10**7)])
def test_residue_products_are_exact(width, size):
    rng = np.random.default_rng(width)
    a, b = (rng.integers(-size, size + 1, (n, width)) for n in (20, 30))
    product = ResidueProduct(width, int(max((a**2).sum(axis=1).max(), (b**2).sum(axis=1).max())))
    assert (product.multiply(product.split(a), product.split(b)) == a @ b.T).all()


def test_scores_beyond_the_exact_range_are_refused():
    with pytest.raises(ValueError):
        ResidueProduct(8, 1 << 60)


def plain_negatives(rows, positives, negatives):
    out = []
    for a, va, la in rows:
        score = lambda v: sum(x * y for x, y in zip(va, v))
        ranked = sorted(((-score(v), i, lab) for i, v, lab in rows if i != a))
        if a % 10:
            continue
        for like, p, _ in [r for r in ranked if r[2] == la][:positives]:
            fits = [r for r in ranked if r[2] != la and 50 * -like <= 100 * -r[0] <= 95 * -like][:negatives]
            out += [(a, p, k + 1, n, -like, -s) for k, (s, n, _) in enumerate(fits)]
    return sorted(out)


def test_hard_negatives_equal_a_plain_search(spark, monkeypatch):
    rng = random.Random(0)
    rows = [(i, [rng.randrange(-3, 9) for _ in range(5)], rng.choice("aab")) for i in range(150)]
    rows += [(200 + i, rows[0][1], "b") for i in range(8)]  # ties
    table = [(i, [x / 256 for x in v], lab, 1, "x") for i, v, lab in rows]
    odd = [(300, None, "a"), (310, [1.0, None, 0.0, 0.0, 0.0], "a"), (320, [float("nan")] * 5, "b"), (330, [float("inf")] * 5, "b"), (None, [1.0] * 5, "a"), (340, [1.0] * 5, None)]
    df = spark.createDataFrame([*table, *((*r, 1, "x") for r in odd)], "vec_id long, vec array<double>, label string, id int, anchor string").repartition(3)
    mine = lambda df: sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 10 == 0, "vec_id", "vec", "label").collect()))
    found = mine(df)
    expected = plain_negatives(rows, 5, 3)
    assert [(a, p, r, n, x, y) for a, p, r, n, x, y in found] == expected and len(expected) > 50
    monkeypatch.setattr("wordloom.llm.negatives.BLOCK_VALUES", 20)  # several blocks of anchors
    assert mine(df) == expected
    assert mine(df.limit(0)) == []
    assert mine(df.withColumn("vec", F.array().cast("array<double>"))) == sorted(mine(df.withColumn("vec", F.array(F.lit(0.0)))))
