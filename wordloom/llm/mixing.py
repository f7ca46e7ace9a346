"""Mix sources to target weights by temperature.

The share of each source in all tokens is raised to an exponent between 0
(equal weights) and 1 (natural shares). The exponent is found by bisection:
either the weights reach a target entropy, or no document is repeated more
often than a limit allows. Each source then gets its budget of tokens from
repeated passes over its documents. A pass visits blocks of documents in
random order, and the last pass stops within the document that fills the
budget.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.session import materialize

BLOCK_ROWS = 1_000_000  # a block of documents is ordered in one task


@dataclass(frozen=True)
class Mix:
    """Exponent, weight of each source and how often its tokens are used."""

    exponent: float
    weights: list[float]
    passes: list[float]


def bisected(rises: callable, low: float = 0.0, high: float = 1.0) -> float:
    """The point from which on ``rises`` is true, within 1e-12."""
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (low, middle) if rises(middle) else (middle, high)
    return high


def temperature_mix(tokens: list[float], *, target_entropy: float | None = None, max_repeats: float = 2.0) -> Mix:
    """Weights for sources of these sizes. ``target_entropy`` is in nats and
    takes precedence over ``max_repeats``; one that no exponent reaches gives
    the nearest. Every token is used once at least, so the smallest number of
    passes is 1. Sources without tokens have weight 0 and one pass."""
    full = [t for t in tokens if t > 0]

    def weights(exponent: float) -> list[float]:
        powers = [(t / sum(full)) ** exponent for t in full]
        return [p / sum(powers) for p in powers]

    def entropy(exponent: float) -> float:
        return -sum(w * math.log(w) for w in weights(exponent))

    if not full:
        return Mix(1.0, [0.0] * len(tokens), [1.0] * len(tokens))
    if target_entropy is None:
        exponent = bisected(lambda x: (max(full) / min(full)) ** (1 - x) <= max_repeats)
    else:
        exponent = bisected(lambda x: entropy(x) <= target_entropy)
    by_size, budget = dict(zip(full, weights(exponent))), 0.0
    budget = max(t / w for t, w in by_size.items())
    return Mix(exponent, [by_size.get(t, 0.0) for t in tokens], [by_size[t] * budget / t if t > 0 else 1.0 for t in tokens])


def token_count(text: str) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long")


def mix_sources(df: DataFrame, row_id: str, source: str, text: str, *, target_entropy: float | None = None,
                max_repeats: float = 2.0, seed: int = 0, blocks: int | None = None) -> DataFrame:
    """The rows of ``df``, each as often as the mix uses it, with the columns
    ``mix_weight`` (of the source), ``mix_pass`` (from 0) and ``mix_order``:
    sorted by pass and order, the rows are the mixed corpus. Existing columns
    of these names are replaced.

    Every row is used once at least. The tokens of a source miss its budget by
    less than one document. A null source is a source of its own, and null
    texts have no tokens. Rows that repeat an id are taken together. Each source
    is cut into ``blocks`` blocks: by default 256, or more for a large table. One
    row per source (not per document) is handled on the driver. An empty table
    gives an empty one.
    """
    df = df.drop("mix_weight", "mix_pass", "mix_order")
    code = F.xxhash64(F.lit(seed), F.col(row_id))
    block = F.pmod(F.col("__code"), F.lit(blocks or max(256, -(-df.count() // BLOCK_ROWS))))
    keyed = df.withColumn("__code", code).withColumn("__block", F.xxhash64(F.lit(f"last {seed}"), F.col(source), block))
    keyed = keyed.withColumn("__code", F.xxhash64("__code"))

    sizes = materialize(keyed.select(F.col(source).alias("__of"), "__block", "__code", token_count(text).alias("__tokens")))
    totals = sizes.groupBy("__of").agg(F.sum("__tokens").alias("tokens")).collect()
    mix = temperature_mix([r.tokens for r in totals], target_entropy=target_entropy, max_repeats=max_repeats)
    rows = []
    for total, weight, passes in zip(totals, mix.weights, mix.passes):
        whole = int(passes + 1e-9)
        rows.append((total["__of"], weight, whole, max(0.0, (passes - whole) * total.tokens)))
    plan = df.sparkSession.createDataFrame(
        rows, f"__of {df.schema[source].dataType.simpleString()}, __weight double, __whole int, __budget double")

    # Where the last pass ends: first the block, then the row within it.
    before = lambda order: F.sum("__tokens").over(Window.partitionBy("__of").orderBy(order)) - F.col("__tokens")
    same = lambda other: F.col("plan.__of").eqNullSafe(other)
    blocks = sizes.groupBy("__of", "__block").agg(F.sum("__tokens").alias("__tokens")).withColumn("__before", before("__block"))
    ends = blocks.alias("b").join(plan.alias("plan"), same(F.col("b.__of"))).where("__before < __budget").groupBy("b.__of").agg(
        F.max(F.struct("__block", (F.col("__budget") - F.col("__before")).alias("room"))).alias("end"))
    ends = ends.select("__of", F.col("end.__block").alias("__last"), F.col("end.room").alias("__room"))
    inside = sizes.alias("s").join(ends.alias("plan"), same(F.col("s.__of")) & (F.col("__block") == F.col("__last"))).select(
        "s.__of", "__last", "__room", "__code", "__tokens").withColumn("__before", before("__code"))
    stops = inside.where("__before < __room").groupBy("__of", "__last").agg(F.max("__code").alias("__stop"))
    plan = materialize(plan.alias("plan").join(stops.alias("s"), same(F.col("s.__of")), "left").select("plan.*", "__last", "__stop"))

    again = (F.col("__block") < F.col("__last")) | ((F.col("__block") == F.col("__last")) & (F.col("__code") <= F.col("__stop")))
    uses = F.col("__whole") + F.coalesce(again, F.lit(False)).cast("int")
    # One row per source, which the driver held before.
    used = keyed.join(F.broadcast(plan).alias("plan"), same(F.col(source))).withColumn(
        "mix_pass", F.explode(F.sequence(F.lit(0), uses - 1)))
    # The last, partial pass keeps the order of blocks that chose its rows; the others draw their own.
    drawn = F.when(F.col("mix_pass") == F.col("__whole"), F.col("__block")).otherwise(F.xxhash64("mix_pass", "__block"))
    return used.select(*df.columns, F.col("__weight").alias("mix_weight"), "mix_pass",
                       F.struct(drawn.alias("block"), F.col("__code").alias("row")).alias("mix_order"))
