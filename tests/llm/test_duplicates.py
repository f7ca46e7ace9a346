"""Exact, near and partial duplicates against brute force. All texts are made up."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
import xxhash

from wordloom.llm.components import connected_components
from wordloom.llm.exact_dedup import find_copies
from wordloom.llm.repeated_text import remove_repeats
from wordloom.llm.simhash import close_pairs, fingerprint, near_duplicates

SCHEMA = "doc_id long, text string, id string, body int, piece int"


def table(spark, texts):
    """Rows with ids from 1 and other columns whose names clash with inner ones."""
    return spark.createDataFrame([(i + 1, t, "x", None, 3) for i, t in enumerate(texts)], SCHEMA).repartition(3)


ODD = [None, "", " ", "Ab", "aB", "ÄB", "äb", "long " * 5000, "long " * 5000, "a\nb", "same", "same", "same"]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("texts", [ODD, [], ["copy"] * 1500 + ["other"]])
def test_exact_copies(spark, texts, keep):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[(text or "").translate(lower)].append(i + 1)
    best = min if keep == "smallest" else max
    expected = {i: (best(ids), len(ids), i == best(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    found = find_copies(table(spark, texts), "doc_id", "text", keep=keep).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected and len(found) == len(texts)
    if len(texts) > 1000:
        assert sorted(find_copies(table(spark, texts), "doc_id", "text", keep=keep, pieces=3).collect()) == sorted(found)


def brute_fingerprint(text, words):
    parts = (text or "").encode().lower().split()
    shingles = [b" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    codes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(c >> bit & 1 for c in codes) > len(codes))


def test_fingerprints():
    for text in [*ODD, "one two", "a b c d e a b c", "Ein Wörter buch mit\tTab"]:
        assert fingerprint(text, 3) == brute_fingerprint(text, 3)


@pytest.mark.parametrize("max_bits", [1, 2, 3])
@pytest.mark.parametrize("crowded", [3, 64])
def test_close_codes_are_connected(spark, max_bits, crowded):
    rng = random.Random(max_bits)
    codes = {rng.getrandbits(64) for _ in range(20)}
    for _ in range(150):  # a crowd of codes near each other
        codes.add(rng.choice(sorted(codes)) ^ (1 << rng.randrange(64)) ^ (rng.random() < 0.5) << rng.randrange(64))
    codes = sorted(c - (1 << 64) if c >> 63 else c for c in codes)
    close = [(a, b) for i, a in enumerate(codes) for b in codes[i + 1 :] if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits]
    df = spark.createDataFrame([(c,) for c in codes], "code long")
    pairs = close_pairs(df, max_bits, crowded=crowded)
    assert {tuple(sorted(p)) for p in pairs.collect()} <= set(close)
    assert groups_of(connected_components(pairs).collect()) == groups_of(components(close))


def components(links):
    root = {n: n for link in links for n in link}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        root[find(a)] = find(b)
    return [(n, find(n)) for n in root]


def groups_of(labels):
    groups = defaultdict(set)
    for node, label in labels:
        groups[label].add(node)
    return {frozenset(g) for g in groups.values()}


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (5, 5)], "a long, b long")
    assert groups_of(connected_components(links).collect()) == {frozenset(range(301)), frozenset({1000, 1001})}


def test_near_copies_share_the_smallest_id(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choice(words) for _ in range(2000)]
    edited = [*base[:1000], "new", *base[1001:]]
    texts = [None, " ".join(base), " ".join(edited), "", " ".join(rng.sample(words, 50))]
    found = {r.doc_id: r for r in near_duplicates(table(spark, texts), "doc_id", "text").collect()}
    assert [found[i].component_id for i in range(1, 6)] == [1, 2, 2, 1, 5]
    assert found[1].fingerprint == "0" * 16
    assert near_duplicates(table(spark, []), "doc_id", "text").collect() == []


def brute_removal(texts, length):
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in bodies for i in range(len(b) - length + 1))
    for number, b in enumerate(bodies):
        covered = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        spans = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        kept = bytes(x for x, c in zip(b, covered) if not c)
        yield number + 1, len(b), sum(covered), spans, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("length, q, crowded", [(20, 6, 50_000), (12, 4, 5), (30, 8, 1)])
def test_repeated_passages(spark, length, q, crowded):
    rng = random.Random(length)
    texts = ["".join(rng.choice(["ab", "é", "x", "yz ", "abab", "q"]) for _ in range(rng.randint(0, 60))) for _ in range(100)]
    texts += ["ab" * 40, None, "", "a" * 70, texts[5], texts[5] + "tail", "start" + texts[7]]
    found = remove_repeats(table(spark, texts), "doc_id", "text", length=length, q=q, crowded=crowded)
    assert sorted(tuple(r)[:5] for r in found.collect()) == list(brute_removal(texts, length))


def test_repeats_in_an_empty_table(spark):
    assert remove_repeats(table(spark, []), "doc_id", "text").collect() == []
