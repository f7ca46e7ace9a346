"""Near-duplicate texts by SimHash fingerprints.

Each text gets a 64-bit fingerprint of its word shingles. Fingerprints that
differ in at most ``max_bits`` bits are linked, and linked texts form a
component. To find the links, the fingerprint is split into blocks: two that
differ in few bits agree in some of the blocks, so they meet in a join on
those blocks, where their distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.components import connected_components
from wordloom.session import materialize

SHINGLE_SEED = 42
SLICE = 1 << 16  # shingles whose bits are counted together


def fingerprint(text: str | None, words: int) -> int:
    """64-bit SimHash of the ``words``-word shingles of ``text``, repeats
    included. A shorter text is one shingle; one without words gives zero."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII white space only
    if not parts:
        return 0
    body, ends = b" ".join(parts), np.cumsum([len(p) + 1 for p in parts]) - 1
    n = max(1, len(parts) - words + 1)
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    codes = np.array([digest(body[a:b], SHINGLE_SEED) for a, b in zip(starts, ends[-n:].tolist())], dtype="<u8")
    ones = sum(np.unpackbits(codes[i : i + SLICE].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
               for i in range(0, n, SLICE))
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprints(df: DataFrame, row_id: str, text: str, words: int) -> DataFrame:
    """``id``, ``text_code`` (a checksum of the text) and ``code`` (the
    fingerprint as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            codes = np.array([fingerprint(t.as_py(), words) for t in b.column(2)], dtype="u8").view("i8")
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(codes)], ["id", "text_code", "code"])

    rows = df.select(F.col(row_id).alias("id"), F.xxhash64(text).alias("text_code"), F.col(text).alias("body"))
    return rows.mapInArrow(run, f"id {df.schema[row_id].dataType.simpleString()}, text_code long, code long")


def block_keys(code: str, max_bits: int, shared: int) -> Column:
    """Keys of every choice of ``shared`` of ``max_bits + shared`` blocks. Two
    codes that differ in at most ``max_bits`` bits agree in one key."""
    blocks = max_bits + shared
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), shared):
        mask = sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.col(code).bitwiseAND(F.lit(m).cast("long")).alias("part")) for m in masks])


def close_pairs(codes: DataFrame, max_bits: int, *, shared: int = 3, crowded: int = 64) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``code`` values which
    differ in at most ``max_bits`` bits.

    Codes that share blocks are compared pair by pair. Where more than
    ``crowded`` codes share them, pairs would grow with the square of the
    group. With one or two differing bits allowed there is an exact way that
    doesn't: two codes are that close exactly if flipping at most one bit of
    each makes them equal, so each code lists these values for the bits
    outside the shared blocks and is linked to the smallest code with a value
    in common.
    """
    keyed = materialize(codes.select("code", F.explode(block_keys("code", max_bits, shared)).alias("k")).select("code", "k.mask", "k.part"))
    sizes = keyed.groupBy("mask", "part").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    met = keyed.join(sizes, ["mask", "part"])
    few = met if max_bits > 2 else met.where(F.col("size") <= crowded)
    left, right = few.withColumnRenamed("code", "a"), few.select("mask", "part", F.col("code").alias("b"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = left.join(right, ["mask", "part"]).where((F.col("a") < F.col("b")) & (apart <= max_bits)).select("a", "b")
    if max_bits > 2 or max_bits < 1:
        return pairs.distinct()
    bits = F.array(*[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    free = F.filter(bits, lambda bit: bit.bitwiseAND(F.col("mask")) == 0)
    flipped = F.concat(F.array("code"), F.transform(free, lambda bit: bit.bitwiseXOR(F.col("code"))))
    many = met.where(F.col("size") > crowded).select("code", F.explode(flipped).alias("value"))
    if max_bits == 1:  # one side unchanged
        many = many.withColumn("own", F.col("code") == F.col("value"))
        hubs = many.where("own").select(F.col("code").alias("a"), "value").distinct()
    else:
        hubs = many.groupBy("value").agg(F.min("code").alias("a"))
    linked = many.join(hubs, "value").where("a != code").select("a", F.col("code").alias("b"))
    return pairs.union(linked).distinct()


def linked_codes(marked: DataFrame, least: Column, max_bits: int) -> DataFrame:
    """``code``, ``least`` (the smallest over its rows) and ``component`` of
    every distinct fingerprint in ``marked``."""
    groups = marked.groupBy("code").agg(F.min(least).alias("least"))
    labels = connected_components(close_pairs(groups.select("code"), max_bits))
    return materialize(groups.join(labels, F.col("code") == F.col("node"), "left").select(
        "code", "least", F.coalesce("component", "code").alias("component")))


def near_duplicates(df: DataFrame, row_id: str, text: str, *, words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per row of ``df``: its id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that can be reached over links between
    fingerprints of at most ``max_bits`` differing bits.

    Texts without words (null and empty ones too) have fingerprint zero and
    are linked like any others. Rows that repeat an id are repeated in the
    result. Null ids are never the smallest unless all are null. An empty
    table gives an empty result.
    """
    marked = materialize(with_fingerprints(df, row_id, text, words))
    joined = linked_codes(marked, F.col("id"), max_bits)
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    found = joined.join(least, "component").select("code", "component_id")
    return marked.join(found, "code").select(
        F.col("id").alias(row_id), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def without_copies(df: DataFrame, row_id: str, text: str, *, words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``df`` for each group of near copies (see
    :func:`near_duplicates`): that of the smallest id, null ids last.

    Ids may be null or repeat. Of rows that share both id and text, any one
    stands for all.
    """
    marked = materialize(with_fingerprints(df, row_id, text, words))
    rows = marked.groupBy("id", "text_code", "code").agg((F.count(F.lit(1)) > 1).alias("repeated"))
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_code", "repeated")
    chosen = linked_codes(rows, first, max_bits).groupBy("component").agg(F.min("least").alias("least")).select(
        F.col("least.id").alias("__id"), F.col("least.text_code").alias("__text_code"), F.col("least.repeated").alias("__repeated"))
    found = df.join(chosen, F.col(row_id).eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__text_code")))
    once, again = found.where(~F.col("__repeated")), found.where("__repeated").dropDuplicates(["__id", "__text_code"])
    return once.select(*df.columns).union(again.select(*df.columns))
