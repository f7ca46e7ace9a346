"""Benchmark leaks, languages, quality, mixing and sharding. All texts are made up."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordloom.llm import decontamination
from wordloom.llm.decontamination import find_items
from wordloom.llm.language import identified, learn
from wordloom.llm.mixing import mix_sources, temperature_mix
from wordloom.llm.quality import prior_weight, score_documents
from wordloom.llm.sharding import communication_matrix, hypergeometric, shard_rows


def prose(rng, n, letters="abcdefghij"):
    return [rng.choice(letters) + rng.choice(letters) + rng.choice("xyz") for _ in range(n)]


def test_leaks_are_found_also_when_edited(spark):
    rng = random.Random(0)
    items = [prose(rng, 40) for _ in range(5)]
    edited = [w for i, w in enumerate(items[1]) if i % 9]
    edited[10:11] = ["two", "words"]
    texts = [" ".join(prose(rng, 200)) for _ in range(10)]
    texts += [" ".join([*prose(rng, 50), *items[0], *prose(rng, 50)]).upper(), ". ".join([*edited, *prose(rng, 9000)]), None, "", "one two"]
    docs = spark.createDataFrame([(i, t, "x", 1.0) for i, t in enumerate(texts)], "doc_id long, text string, id string, score double")
    tests = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(8, None), (9, "short"), (10, " ".join(items[0]))], "item_id long, text string")
    for block_items in (20_000, 2):
        found = find_items(docs, "doc_id", "text", tests, "item_id", "text", block_items=block_items).collect()
        assert {(r.id, r.item_id) for r in found} == {(10, 0), (10, 10), (11, 1)}
        full = next(r for r in found if r.item_id == 0)
        assert (full.score, full.first_word, full.last_word) == (1.0, 50, 89)
    assert find_items(docs, "doc_id", "text", tests.limit(0), "item_id", "text").collect() == []
    assert find_items(docs.limit(0), "doc_id", "text", tests, "item_id", "text").collect() == []


def test_edited_leaks_are_found_next_to_many_exact_ones(spark):
    rng = random.Random(1)
    item = prose(rng, 38)
    edited = ["changed" if i % 6 == 5 else w for i, w in enumerate(item)]
    texts = [" ".join([*prose(rng, 20), *item]) for _ in range(100)] + [" ".join(edited), " ".join(item[19:]), " ".join(prose(rng, 60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    found = {r.id: r.score for r in find_items(docs, "doc_id", "text", tests, "item_id", "text").collect()}
    assert found == {**dict.fromkeys(range(100), 1.0), 100: pytest.approx(26 / 38), 101: 0.5}


def plain_match(item, text, least=0.4, least_words=6):
    """Smith-Waterman over all cells: the best score and, of equal scores, the most words in common."""
    best, above = (0, 0), [(0, 0)] * (len(text) + 1)
    for a in item:
        row = [(0, 0)]
        for j, b in enumerate(text):
            score, same = above[j]
            row.append(max((0, 0), (score + 1, same + 1) if a == b else (score - 1, same), (above[j + 1][0] - 1, above[j + 1][1]), (row[j][0] - 1, row[j][1])))
        best, above = max(best, *row), row
    return best[0] / len(item) if best[0] >= least * len(item) and best[1] >= min(len(item), least_words) else None


def test_matches_equal_plain_alignment_of_all_pairs(spark):
    rng = random.Random(5)
    phrase = "which of the following is".split()
    items = [[*phrase[: rng.randint(3, 5)], *prose(rng, rng.randint(4, 25), "abc")] for _ in range(60)]
    texts = []
    for i in range(240):
        words = list(rng.choice(items))
        for _ in range(rng.randint(0, len(words))):  # edits
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = prose(rng, rng.randint(0, 1), "abc")
            words = words or ["x"]
        texts.append([*prose(rng, rng.randint(0, 30), "abc"), *(phrase if i % 3 else []), *words, *prose(rng, 10, "abc")])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    tests = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    grams = lambda words: {tuple(words[i : i + 3]) for i in range(len(words) - 2)}
    wanted = {(d, i): score for d, t in enumerate(texts) for i, item in enumerate(items)
              if grams(t) & grams(item) and (score := plain_match(item, t)) is not None}
    found = {(r.id, r.item_id): r.score for r in find_items(docs, "doc_id", "text", tests, "item_id", "text").collect()}
    assert len(wanted) > 150
    assert found == pytest.approx(wanted)


def test_common_phrases_lose_no_match():
    rng, letters = random.Random(6), "abcdefghijklmnopqrstuvwxyz"
    items = [" ".join(["which of the following", *prose(rng, rng.randint(3, 40), letters)]) for _ in range(500)]
    texts = [" ".join([*prose(rng, 20, letters), rng.choice(items), *prose(rng, 20, letters)]) for _ in range(40)] + ["which of the following " + " ".join(prose(rng, 99, letters))] * 9
    codes, limits = decontamination.words(items)
    body, ends = decontamination.words(texts)
    seeds, marks = decontamination.Seeds.of(codes, limits, 3, 0.4, 6), decontamination.word_marks(codes, limits)
    pairs = list(decontamination.seeded(body, ends, 3, seeds, seeds.table(), marks))
    held = {(int(np.searchsorted(ends, a, side="right") - 1), int(seeds.item[s])) for at, seed in pairs for a, s in zip(at, seed)}
    assert all(any((t, i) in held for i, item in enumerate(items) if item in text) for t, text in enumerate(texts[:40]))
    assert len(held) < 0.1 * len(texts) * len(items)  # all of them share the phrase


def test_common_words_are_no_short_item(spark):
    items = ["what is the capital of France today", "how old is it", "what is the name of the river that flows through Paris"]
    texts = ["Tell me what is the best way to the station", "what is the capital of France today?", "so what is the capital of sunny France today",
             "what is the capital of France now", "nobody knows how old is this", "And how old is it?", "what is the name of your dog",
             "what is the name of the stream that flows through Paris"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_items(docs, "doc_id", "text", tests, "item_id", "text").collect()
    assert {(r.id, r.item_id) for r in found} == {(1, 0), (2, 0), (3, 0), (5, 1), (7, 2)}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(0)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ñéabijkl"}
    rows = [(i, " ".join(prose(rng, 30, letters[l])), l, "x") for i, l in enumerate(sorted(letters) * 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, label string")
    model = learn(df.where("doc_id < 90"), "doc_id", "text", "lang", per_language=20, landmarks=10)
    found = df.where("doc_id >= 90").select("lang", identified("text", model).alias("f")).select("lang", "f.*").collect()
    assert np.mean([r.lang == r.language for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {tuple(r.f) for r in odd.select(identified("text", model).alias("f")).collect()} == {("und", 0.0)}
    nothing = learn(df.limit(0), "doc_id", "text", "lang")
    assert df.limit(2).select(identified("text", nothing)["language"]).distinct().first()[0] == "und"


def test_quality_uses_the_text_and_the_site(spark):
    rng = random.Random(0)
    rows, labels = [], []
    for i in range(600):
        good = i % 3 > 0 if i % 2 else i % 10 == 0  # most documents of even hosts are bad
        words = prose(rng, 60)
        rows.append((i, " ".join(words) + "." if good else " | ".join(words), f"host{i % 2}", None if i % 5 else "s", 1.0))
        if i < 300:
            labels.append((i, int(good)))
    rows += [(900, None, None, None, None), (901, "", "host0", "new", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, p double")
    known = spark.createDataFrame(labels + [(500, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in score_documents(df, known, "doc_id", "text", "source", "lang", "quality").collect()}
    assert len(found) == 602
    assert np.mean([found[i].keep == ("|" not in rows[i][1]) for i in range(300, 600)]) > 0.97
    assert found[0].host_score < found[1].host_score
    assert found[901].section_score == pytest.approx(found[901].host_score)  # nothing else is known of its section
    assert len(score_documents(df, known.limit(0), "doc_id", "text", "source", "lang", "quality").collect()) == 602
    assert score_documents(df.limit(0), known, "doc_id", "text", "source", "lang", "quality").collect() == []


def test_sites_are_shrunk_by_the_measured_spread(spark):
    rng = np.random.default_rng(0)
    sites = rng.normal(0.5, 0.1, 400)  # true means
    rows = [(i, float(p)) for i, site in enumerate(sites) for p in rng.normal(site, 0.05, int(rng.integers(2, 12)))]
    groups = spark.createDataFrame(rows, "host int, p double").groupBy("host").agg(
        F.sum("p").alias("host_sum"), F.sum(F.col("p") * F.col("p")).alias("host_squares"), F.count(F.lit(1)).alias("host_n"))
    weight = prior_weight(groups, "host", F.lit(0.5))
    assert weight == pytest.approx(0.05**2 / 0.1**2, rel=0.2)
    drawn = {r.host: (r.host_sum + weight * 0.5) / (r.host_n + weight) for r in groups.collect()}
    assert np.std([drawn[i] - site for i, site in enumerate(sites)]) < 0.03
    alike = groups.withColumn("host_sum", F.col("host_n") * 0.5).withColumn("host_squares", F.col("host_n") * 0.3)
    assert prior_weight(alike, "host", F.lit(0.5)) == 1e6  # no site differs


def test_site_scores_equal_a_plain_calculation(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(prose(rng, 30)) + ("." if i % 2 else " |"), f"h{i % 7}", "s") for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    known = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    found = {r.doc_id: r for r in score_documents(df, known, "doc_id", "text", "source", "lang", "quality").collect()}
    p = {i: found[i].text_score for i in found}
    mean, hosts = np.mean(list(p.values())), [[p[i] for i in range(200) if i % 7 == h] for h in range(7)]
    inside = sum(np.var(h) * len(h) for h in hosts) / (200 - 7)
    real = (sum(len(h) * (np.mean(h) - mean) ** 2 for h in hosts) - 7 * inside) / 200
    weight = min(1e6, max(0.01, inside / real)) if real > 0 else 1e6
    for i in range(200):
        h = hosts[i % 7]
        assert found[i].host_score == pytest.approx((sum(h) - p[i] + weight * mean) / (len(h) - 1 + weight))


def test_temperature():
    entropy = lambda ws: -sum(w * math.log(w) for w in ws if w)
    assert entropy(temperature_mix([900, 90, 10], target_entropy=0.8).weights) == pytest.approx(0.8)
    mix = temperature_mix([900, 90, 10, 0], max_repeats=3)
    assert (min(mix.passes), max(mix.passes)) == (pytest.approx(1), pytest.approx(3))
    assert temperature_mix([]).weights == []


def test_mixed_sources_meet_their_weights(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 10 else None if i % 20 else "small", 5) for i in range(3000)]
    df = spark.createDataFrame([*rows, (5000, None, "empty", 5)], "doc_id long, text string, source string, weight int")
    used = mix_sources(df, "doc_id", "source", "text", max_repeats=2.5).collect()
    assert len({r.doc_id for r in used}) == 3001
    tokens = {s: sum(len((r.text or "").split()) for r in used if r.source == s) for s in ("big", None, "small")}
    for source, held in tokens.items():
        weight = next(r.mix_weight for r in used if r.source == source)
        assert abs(held - weight * sum(tokens.values())) <= 3 * 7
    assert mix_sources(df.limit(0), "doc_id", "source", "text").collect() == []


def test_the_number_of_blocks_changes_no_share(spark):
    df = spark.createDataFrame([(i, "w " * (1 + i % 7), "big" if i % 10 else "small") for i in range(2000)], "doc_id long, text string, source string")
    tokens = lambda blocks: {r.source: r.n for r in mix_sources(df, "doc_id", "source", "text", max_repeats=2.5, blocks=blocks).groupBy("source").agg(
        F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).collect()}
    few, many = tokens(4), tokens(3000)
    assert few.keys() == many.keys() and all(abs(few[s] - many[s]) <= 7 for s in few)


def test_hypergeometric_draws():
    rng = random.Random(0)
    draws = [hypergeometric(rng, 30, 100, 20) for _ in range(20_000)]
    assert np.mean(draws) == pytest.approx(6, abs=0.05)
    assert np.var(draws) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.05)
    huge = hypergeometric(rng, 10**11, 8 * 10**11, 10**8)
    assert abs(huge - 10**8 / 8) < 10**5
    matrix = np.array(communication_matrix([5, 0, 17, 9], 4, 1))
    assert matrix.sum(axis=1).tolist() == [5, 0, 17, 9] and matrix.sum(axis=0).tolist() == [8, 8, 8, 7]


def test_shards_have_exact_sizes_and_gapless_slots(spark):
    rows = [(i if i % 50 else None, "x", i) for i in range(1001)]
    df = spark.createDataFrame(rows, "doc_id long, shard string, rank int")
    placed = shard_rows(df, 4, ["doc_id"], partitions=16)
    found = placed.collect()
    for shard, size in enumerate([251, 250, 250, 250]):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(size))
    assert sorted(r["rank"] for r in found) == list(range(1001))
    again = shard_rows(df.where("doc_id is not null").repartition(7), 4, ["doc_id"], partitions=16)
    once = shard_rows(df.where("doc_id is not null"), 4, ["doc_id"], partitions=16)
    assert sorted(again.select("doc_id", "shard", "slot").collect()) == sorted(once.select("doc_id", "shard", "slot").collect())
    assert shard_rows(df.limit(0), 4, ["doc_id"]).collect() == []
    spread = placed.groupBy("shard").agg(F.avg("rank")).collect()
    assert all(abs(r[1] - 500) < 80 for r in spread)
