"""Arg-max, rows-at-maximum and top-k-with-ties operators.

None of these sends the data to one task: the maximum is a partial/final
aggregate (one row, broadcast back), per-group maxima are a keyed aggregate
joined back on the key, and top-k thresholds come from a bounded
``orderBy().limit(k)`` (a per-partition top-k merged on the driver side of
the plan, ``TakeOrderedAndProject``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rows_at_max(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``col`` equals the maximum of ``col`` (within ``by`` groups).

    Ties are all kept. Rows with a null ``col`` never qualify. Without groups
    the maximum is a one-row aggregate and is broadcast (its size is fixed);
    with groups the per-group maxima are joined back on the group keys and the
    planner picks the join strategy from their measured size.
    """
    by = list(by)
    mx = "__max_" + col
    if not by:
        top = df.agg(F.max(col).alias(mx))
        return df.join(F.broadcast(top), F.col(col) == F.col(mx)).drop(mx)
    top = df.groupBy(*by).agg(F.max(col).alias(mx))
    return df.join(top, by).where(F.col(col) == F.col(mx)).drop(mx).select(*df.columns)


def arg_max(df: DataFrame, col: str, tie_breaker: str) -> DataFrame:
    """One row holding the maximum of ``col``; among ties the row with the
    smallest ``tie_breaker``. No rows when ``col`` is null everywhere.

    ``max_by`` over a struct is a single partial/final aggregation.
    """
    others = [c for c in df.columns]
    packed = F.struct(F.col(col), (-F.col(tie_breaker)).alias("__neg_tb"))
    best = df.where(F.col(col).isNotNull()).agg(
        F.max_by(F.struct(*others), packed).alias("__best")
    )
    return best.where(F.col("__best").isNotNull()).select("__best.*")


def top_with_ties(df: DataFrame, col: str, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank is at most ``n``, where rank = 1 + the number of rows
    with a strictly greater ``col``; ties at the cut are all kept.

    The n-th largest value is found with a bounded top-n; ranks are computed
    over the at most ``n`` distinct values that pass it and joined back as a
    broadcast of at most ``n`` rows.
    """
    vals = df.where(F.col(col).isNotNull())
    cut = vals.select(col).orderBy(F.desc(col)).limit(n).agg(F.min(col).alias("__cut"))
    kept = vals.join(F.broadcast(cut), F.col(col) >= F.col("__cut")).drop("__cut")
    per_value = kept.groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy(F.desc(col)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(
        col, (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1).cast("int").alias(rank_col)
    )
    return kept.join(F.broadcast(ranks), col)


def sorted_distinct_list(values: str, sep: str = " ") -> F.Column:
    """Aggregate expression: the distinct values sorted and joined by ``sep``."""
    return F.array_join(F.array_sort(F.collect_set(values)), sep)


def first_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1.

    Each group is first cut down in parts, as many as there are shuffle
    partitions, so no task meets a whole one.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    few = df.withColumn("__part", part).withColumn(rank_col, F.row_number().over(Window.partitionBy(*by, "__part").orderBy(*order)))
    left = few.where(F.col(rank_col) <= n).drop("__part", rank_col)
    return left.withColumn(rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col(rank_col) <= n)
