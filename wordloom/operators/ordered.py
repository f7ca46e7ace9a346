"""Running sums over whole tables.

A window without keys would put the table into one task. Here the rows are cut
into blocks that follow each other in the wanted order: sums are taken inside
each block, and the few block totals give every block its start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.session import materialize


def in_ranges(df: DataFrame, order: Sequence[Column | str], block: str = "block") -> DataFrame:
    """``df``, stored, with a column ``block`` that numbers consecutive ranges
    of ``order``. The number of ranges follows the volume of the data."""
    return materialize(df.repartitionByRange(*order).withColumn(block, F.spark_partition_id()))


def with_running_sum(df: DataFrame, value: str, order: Sequence[Column | str], *, block: str, by: Sequence[str] = (),
                     upto: str = "upto", below: str = "below", total: str = "total") -> DataFrame:
    """Add the sums of ``value`` over all rows up to each one (``upto``), over
    those before it (``below``) and over all rows (``total``), within groups
    ``by``.

    ``block`` numbers parts of a group that follow each other in the order of
    ``order``, which must tell the rows of a block apart. Values are added in
    that order, so sums of doubles depend on the blocks alone and not on how
    Spark divides the work, and a row's ``below`` is exactly the ``upto`` of the
    row before it. Of each block, only its total meets the other blocks in one
    task.
    """
    inside = Window.partitionBy(*by, block).orderBy(*order)
    first = F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    summed = df.withColumns({"__upto": first, "__row": F.row_number().over(inside)})
    summed = summed.withColumn("__below", F.coalesce(F.lag("__upto").over(inside), F.lit(0)))
    held = summed.groupBy(*by, block).agg(F.max_by("__upto", "__row").alias("__held"))
    blocks = Window.partitionBy(*by).orderBy(block)
    starts = held.select(
        *by, block, F.coalesce(F.sum("__held").over(blocks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__start"),
        F.sum("__held").over(blocks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(total))
    return summed.join(F.broadcast(starts), [*by, block]).select(
        *df.columns, (F.col("__start") + F.col("__below")).alias(below), (F.col("__start") + F.col("__upto")).alias(upto), total)
