"""Short fingerprints of texts that tell how alike the texts are.

One-permutation MinHash: the word shingles of a text are hashed once and dealt
into bins by their leading bits, and each bin keeps its smallest hash. A bin
that got none copies one that did: the first in an order of its own, the same
for all texts, so that like texts copy alike. Only four bits of each bin are
stored. These also agree by chance, which the likeness corrects for.

All of this is column expressions, so texts are fingerprinted where they are
read and nothing is shuffled.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 256  # named by the first 8 bits of a hash, as a signed number
REST = (1 << 56) - 1  # the bits after those
BITS = 4
PACKED = 64 // BITS  # bins in one long
TRIALS = 8


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: Column, words: int) -> Column:
    """Hashes of all runs of ``words`` words in lower case. A text of fewer
    words is one run, also if it is null or has none."""
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda word: word != "")

    def runs(codes: Column) -> Column:
        starts = F.slice(codes, 1, F.greatest(F.size(codes) - (words - 1), F.lit(0)))
        whole = F.transform(starts, lambda code, i: F.xxhash64(code, *[codes[i + k] for k in range(1, words)]))
        return F.when(F.size(codes) < words, F.array(F.xxhash64(codes))).otherwise(whole)

    return bound(F.transform(found, lambda word: F.xxhash64(word)), runs)


def smallest_per_bin(hashes: Column) -> Column:
    """The smallest hash of each bin, in order of the bins; null for an empty
    bin."""
    ends = _table([b << 56 | REST for b in range(-BINS // 2, BINS // 2)])  # the last value of each bin
    first = lambda codes: F.filter(codes, lambda code, i: (i == 0) | (F.shiftright(code.bitwiseXOR(F.get(codes, i - 1)), 56) != 0))
    return F.transform(bound(F.sort_array(F.concat(hashes, ends)), first), lambda code: F.when(code.bitwiseAND(F.lit(REST)) != REST, code))


def filled(smallest: Column) -> Column:
    """Give every empty bin the value of a full one. It tries bins in a random
    order of its own, and if many are empty, takes the full bin whose hash with
    it is smallest."""
    rng = random.Random(BINS)
    tried = [_table([rng.randrange(BINS) for _ in range(BINS)]) for _ in range(TRIALS)]

    def copied(i: Column) -> Column:
        full = F.filter(smallest, lambda code: code.isNotNull())
        ranked = F.transform(full, lambda code: F.struct(F.xxhash64(i, F.shiftright(code, 56)).alias("rank"), code.alias("code")))
        return F.xxhash64(F.coalesce(*[smallest[bins[i]] for bins in tried], F.array_min(ranked)["code"]), i)

    return F.transform(smallest, lambda code, i: F.coalesce(code, copied(i)))


def _table(numbers: list[int]) -> Column:
    """A constant array (the optimizer folds the parsing)."""
    return F.from_json(F.lit(json.dumps(numbers)), "array<bigint>")


def fingerprint(text: Column | str, words: int = 5) -> Column:
    """The fingerprint of a text from its runs of ``words`` words: an array of
    16 longs. Texts that differ in case and white space alone have equal ones,
    and null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    codes = bound(smallest_per_bin(shingle_hashes(text, words)), filled)
    joined = lambda some: F.aggregate(some, F.lit(0).cast("long"), lambda out, code: F.shiftleft(out, BITS).bitwiseOR(
        code.bitwiseAND(F.lit((1 << BITS) - 1))))
    return bound(codes, lambda codes: F.transform(
        F.sequence(F.lit(0), F.lit(BINS // PACKED - 1)), lambda i: joined(F.slice(codes, i * PACKED + 1, PACKED))))


def hex_digits(packed: Column | str) -> Column:
    """A fingerprint as a string, one digit for each bin."""
    return F.array_join(F.transform(packed, lambda part: F.lower(F.lpad(F.hex(part), PACKED, "0"))), "")


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of common shingles (Jaccard) of two texts, from their
    fingerprints: 0 to 1, null if either is null. Its standard error is 0.03 at
    most."""
    low = F.lit(sum(1 << i for i in range(0, 64, BITS)))
    differing = lambda x: reduce(lambda out, s: out.bitwiseOR(F.shiftrightunsigned(x, s)), range(1, BITS), x)
    apart = F.transform(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), lambda x: F.bit_count(differing(x).bitwiseAND(low)))
    agreeing = 1 - F.aggregate(apart, F.lit(0), lambda out, n: out + n) / BINS
    return F.greatest((agreeing - 2.0**-BITS) / (1 - 2.0**-BITS), F.lit(0.0))
