"""Exact duplicates by sorting the texts themselves.

The normalised texts are range-partitioned by sampled splitters and sorted,
with spilling, inside each partition: by their first characters, a hash that
spreads texts of equal beginnings, and then in full. Equal texts are then neighbours, and a
run ends where a text differs from the one before it in full. A text that
holds a noticeable share of all rows would fill one range; such texts (there
can only be a bounded number of them) are cut into pieces that sort apart,
and the small results of the pieces are joined afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.session import materialize

HEAD = 32  # characters
PART_ROWS = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: str) -> Column:
    """The text with A-Z in lower case; null counts as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)


def find_copies(df: DataFrame, row_id: str, text: str, *, keep: str = "smallest", frequent_share: float = 0.001,
                pieces: int | None = None) -> DataFrame:
    """One row per row of ``df``: its id, ``keep_id`` (the id that stays of
    all rows with an equal text), ``group_size``, ``kept`` and ``text_sha256``
    (hex digest of the normalised text).

    ``keep`` is ``smallest`` or ``largest``. Null texts equal empty ones. Rows
    that repeat an id are counted each, and all of them are kept if their id
    is; a null id is kept only if the group has no other. A text that more
    than ``frequent_share`` of the rows have is sorted in ``pieces`` parts (by
    default 64, or more so that a part has a million rows at most). An empty
    table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    rows = df.select(F.col(row_id).alias("id"), normalised(text).alias("body"), F.col(text).alias("raw"))
    code = F.xxhash64(F.lower(F.coalesce("raw", F.lit(""))))  # equal for all spellings of one text

    # At most 1 / frequent_share texts can be frequent: a bounded list.
    counts = rows.groupBy(code.alias("code")).count()
    size = df.count()
    least, pieces = max(1000, int(size * frequent_share)), pieces or max(64, -(-size // PART_ROWS))
    frequent = [r.code for r in counts.where(F.col("count") > least).select("code").collect()]
    # Splitters are sampled from the start of the text and a hash: whole texts could fill the driver's memory.
    rows = rows.withColumns({"head": F.substring("body", 1, HEAD), "hash": F.xxhash64("body")})
    by = ["head", "hash"]
    if frequent:
        piece = F.when(code.isin(frequent), F.pmod(F.xxhash64("id"), F.lit(pieces)).cast("int")).otherwise(-1)
        rows, by = rows.withColumn("piece", piece), [*by, "piece"]

    run = Window.partitionBy(*by, "body")
    found = rows.drop("raw").repartitionByRange(*by).select(
        "id", *by[2:], F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"),
        best("id").over(run).alias("keep_id"), F.count(F.lit(1)).over(run).alias("group_size"))
    if frequent:
        found = materialize(found)
        whole = found.where("piece >= 0").groupBy("text_sha256").agg(
            best("id").alias("all_keep"), F.count(F.lit(1)).alias("all_size"))
        found = found.join(F.broadcast(whole), "text_sha256", "left").withColumns({
            "keep_id": F.when(F.col("piece") < 0, F.col("keep_id")).otherwise(F.col("all_keep")),
            "group_size": F.coalesce("all_size", "group_size")})
    return found.select(F.col("id").alias(row_id), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
