"""Deal rows into shards uniformly at random with exact shard sizes.

The rows are first split into logical partitions by a hash. How many rows of
each partition go to each shard is drawn from the multivariate hypergeometric
distribution, so the counts are those of a uniform shuffle of all rows while
every shard keeps its exact size. Rows are then permuted within their
partition, dealt out by that matrix and permuted again within their shard.
No task holds a whole shard, and the only thing on the driver is the count
matrix of ``partitions`` x ``shards`` numbers.
"""

from __future__ import annotations

import json
import random
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_ROWS = 1_000_000


def hypergeometric(rng: random.Random, good: int, total: int, draws: int) -> int:
    """Number of good items among ``draws`` taken from ``total`` without
    replacement. Inversion around the mode: the weights of its neighbours
    follow from ratios, so there is no limit on ``total``."""
    low, high = max(0, draws - (total - good)), min(good, draws)
    if low == high:
        return low
    mode = min(high, max(low, (draws + 1) * (good + 1) // (total + 2)))

    def ratio(k: int) -> float:  # weight of k + 1 over weight of k
        return (good - k) * (draws - k) / ((k + 1) * (total - good - draws + k + 1))

    up, down = [1.0], []
    k = mode
    while k < high and up[-1] > 1e-18:
        up.append(up[-1] * ratio(k))
        k += 1
    k, weight = mode, 1.0
    while k > low and weight > 1e-18:
        k -= 1
        weight /= ratio(k)
        down.append(weight)
    sums = list(accumulate(down[::-1] + up))
    return mode - len(down) + min(bisect_left(sums, rng.random() * sums[-1]), len(sums) - 1)


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows of each partition (``rows``) for each shard. Row sums are the
    partition sizes; column sums differ by one at most."""
    rng, total = random.Random(seed), sum(rows)
    left = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for size in rows:
        pool, line = sum(left), []
        for s in range(shards):
            got = hypergeometric(rng, left[s], pool, size) if size else 0
            pool, size, left[s] = pool - left[s], size - got, left[s] - got
            line.append(got)
        matrix.append(line)
    return matrix


def shard_rows(df: DataFrame, shards: int, keys: list[str], *, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``df`` with the columns ``shard`` (0 to ``shards`` - 1) and ``slot``
    (position in the shard, gapless from 0). Existing columns of these names
    are replaced.

    ``keys`` identify a row; rows that agree in all of them are
    interchangeable, and each copy gets a place of its own. Nulls are ordinary
    key values. The result depends on ``keys``, ``seed`` and ``partitions``
    only, not on how Spark splits the input, so a lost task can be repeated.
    A task sorts the rows of one partition; by default there are 1,024, or more
    so that each has about a million rows at most. An empty table gives an empty
    one.
    """
    df = df.drop("shard", "slot")
    partitions = partitions or max(1024, -(-df.count() // PART_ROWS))
    # Both passes before the last read the key columns only.
    sizes = dict(_partitioned(df.select(*keys), keys, seed, partitions).groupBy("__part").count().collect())
    matrix = communication_matrix([sizes.get(p, 0) for p in range(partitions)], shards, seed)
    until = [list(accumulate(line)) for line in matrix]

    blocks = max(1, partitions // shards)
    dealt = lambda rows: _dealt(_partitioned(rows, keys, seed, partitions), keys, until, blocks, seed)
    held = {(s, b): n for s, b, n in dealt(df.select(*keys)).groupBy("shard", "__block").count().collect()}
    before = [[0, *accumulate(held.get((s, b), 0) for b in range(blocks))] for s in range(shards)]

    place = Window.partitionBy("shard", "__block").orderBy("__order", *keys)
    slot = _table(before)[F.col("shard")][F.col("__block")] + F.row_number().over(place) - 1
    return dealt(df).withColumn("slot", slot).select(*df.columns, "shard", "slot")


def _table(numbers: list[list[int]]) -> Column:
    """A constant array of arrays (the optimizer folds the parsing)."""
    return F.from_json(F.lit(json.dumps(numbers)), "array<array<bigint>>")


def _partitioned(df: DataFrame, keys: list[str], seed: int, partitions: int) -> DataFrame:
    mixed = F.xxhash64(F.lit(seed), *[F.coalesce(F.col(k).cast("string"), F.lit("\0")) for k in keys])
    return df.withColumn("__hash", mixed).withColumn("__part", F.pmod("__hash", F.lit(partitions)).cast("int"))


def _dealt(df: DataFrame, keys: list[str], until: list[list[int]], blocks: int, seed: int) -> DataFrame:
    """Permute each partition and deal it out; ``__block`` and ``__order``
    then give a row's place in the second permutation."""
    same = Window.partitionBy("__part").orderBy("__hash", *keys)
    copy = F.row_number().over(same) - F.rank().over(same)
    df = df.withColumn("__order", F.xxhash64(F.lit(f"deal {seed}"), "__hash", copy))
    rank = F.row_number().over(Window.partitionBy("__part").orderBy("__order", *keys)) - 1
    df = df.withColumn("__rank", rank)
    ends = _table(until)[F.col("__part")]
    shard = F.size(F.filter(ends, lambda end: end <= F.col("__rank")))
    again = F.xxhash64(F.lit(f"place {seed}"), "__order")
    return df.withColumn("shard", shard).withColumn("__order", again).withColumn("__block", F.pmod("__order", F.lit(blocks)).cast("int"))
