"""Palindromes hidden in running text, against a search of all stretches."""

import random
import re

from conftest import lines_df

from wordloom.plans.passages import longest_in, palindromic_passages


def all_longest(lines):
    """(start, length, passage, line id) of the longest palindromes of one file."""
    letters = [(c, i) for i, line in lines for c in re.sub("[^a-z0-9]", "", (line or "").lower())]
    text = "".join(c for c, _ in letters)
    stretches = [text[a:b] for a in range(len(text)) for b in range(a + 1, len(text) + 1)]
    best = max((len(s) for s in stretches if s == s[::-1]), default=0)
    return {(a + 1, best, text[a : a + best], letters[a][1]) for a in range(len(text) - best + 1)
            if best and text[a : a + best] == text[a : a + best][::-1]}


def test_longest_palindromes_of_a_text():
    length, starts = longest_in(b"xabcbay" + b"z" * 200 + b"q", 0, 208)
    assert (length, starts.tolist()) == (200, [7])
    assert longest_in(b"abba", 0, 1)[0] == 1  # its centre lies elsewhere


def test_passages_equal_a_search_of_all_stretches(spark):
    rng = random.Random(0)
    files = {f"/f{i}": ["".join(rng.choices("ab" if i % 2 else "abcdeF ,.é", k=rng.randint(0, 12))) for _ in range(rng.randint(1, 12))] for i in range(12)}
    files |= {"/same": ["a" * 90, None, "A a-" * 20], "/none": ["", "?!", None], "/one": ["x"], "/level": ["No lemons,", "no melon", "was it a car"]}
    rows = [(p, line) for p, lines in files.items() for line in lines]
    df = lines_df(spark, [line for _, line in rows], paths=[p for p, _ in rows])
    wanted = {(p, *found) for p in files for found in all_longest([(i + 1, line) for i, (q, line) in enumerate(rows) if q == p])}
    for block, around in ((1 << 18, 1 << 10), (7, 2)):  # the second needs wider blocks
        found = palindromic_passages(df.repartition(5), block=block, around=around).collect()
        assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted
    assert palindromic_passages(df.limit(0)).collect() == []
