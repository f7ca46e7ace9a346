"""Hard negatives: for an anchor and a row like it, the unlike rows that come
closest, but not so close that they might be like it after all.

Scores are exact inner products of whole numbers. The anchors are taken in
blocks of a fixed size that every task gets; each block is multiplied with all
rows twice: first to find the positives, then the negatives in their range.
Tasks keep their best rows only, which are ranked over all tasks afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.residues import ResidueProduct
from wordloom.operators.ranking import first_per_group

BLOCK_VALUES = 4_000_000  # components of the anchors that are held in every task
TILE = 2_000_000  # scores computed at once


def matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Rows of whole numbers; shorter ones are filled up with zeros."""
    sizes, values = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), dtype=values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` greatest scores in each row; of equal
    scores, those of the smallest ids. Minus infinity is never among them."""
    if scores.shape[1] > count:
        least = np.partition(scores, -count, axis=1)[:, -count, None]
        row, column = np.nonzero((scores >= least) & (scores > -np.inf))
    else:
        row, column = np.nonzero(scores > -np.inf)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < count], column[place < count]


def _tiles(batches: Iterator[pa.RecordBatch], product: ResidueProduct, width: int, anchors: np.ndarray,
           ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Scores of parts of the anchors with parts of the rows: the part of the
    anchors, the ids and labels of the rows, and the scores."""
    split = product.split(anchors)
    for batch in batches:
        for at in range(0, len(batch), 4096):
            some = batch.slice(at, 4096)
            ids, labels = some.column(0).to_numpy(), some.column(1).to_numpy()
            rows = product.split(matrix(some.column(2), width))
            step = max(1, TILE // len(ids))
            for first in range(0, len(anchors), step):
                part = slice(first, min(first + step, len(anchors)))
                yield part, ids, labels, product.multiply([s[part] for s in split], rows)


def hard_negatives(df: DataFrame, is_anchor: Column, row_id: str, vector: str, label: str, *, scale: int = 256, positives: int = 5,
                   negatives: int = 3, lowest: int = 50, highest: int = 95) -> DataFrame:
    """The hardest negatives of every anchor and each of its positives:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    A score is the inner product of two vectors after each component x became
    floor(``scale`` * x). Higher scores come first, equal ones by smaller id.
    An anchor's positives are its first ``positives`` rows of the same label,
    and its negatives for one of these are the first ``negatives`` rows of
    another label whose score lies between ``lowest`` and ``highest`` percent
    of the positive's.

    Rows with a null id, label or vector and those with a null or non-finite
    component take no part. A vector that is shorter than others counts as
    ending in zeros. Rows that repeat an id are rows of their own, but a row is
    never compared with one of its own id. Ids are integers. An empty table
    gives an empty result.
    """
    spark = df.sparkSession
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))  # NaN is greater
    labels = F.xxhash64(label)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    rows = df.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & F.forall(vector, finite)).select(
        F.col(row_id).cast("long").alias("id"), labels.alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    square = F.aggregate("vector", F.lit(0.0), lambda out, x: out + x.cast("double") * x)
    width, norm, anchors = rows.agg(F.max(F.size("vector")), F.max(square), F.count_if("anchor")).first()
    blocks = -(-anchors * max(width or 0, 1) // BLOCK_VALUES)
    found = [_block(rows, rows.where("anchor").where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b), ResidueProduct(width, int(norm)),
                    width, positives, negatives, lowest, highest) for b in range(blocks)]
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], schema)


def _block(rows: DataFrame, chosen: DataFrame, product: ResidueProduct, width: int, positives: int, negatives: int, lowest: int,
           highest: int) -> DataFrame:
    """The hard negatives of a block of anchors, few enough for every task."""
    block = chosen.select("id", "label", "vector").toArrow()
    block = block.combine_chunks().to_batches()[0] if len(block) else None
    if block is None:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                     "positive_score long, negative_score long")
    names, labels, anchors = block.column(0).to_numpy(), block.column(1).to_numpy(), matrix(block.column(2), width)

    def likest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, others, scores in _tiles(batches, product, width, anchors):
            fits = (labels[part, None] == others) & (names[part, None] != ids)
            row, column = best(np.where(fits, scores, -np.inf), ids, positives)
            yield pa.RecordBatch.from_arrays([pa.array(row + part.start), pa.array(ids[column]), pa.array(scores[row, column].astype("i8"))],
                                             ["anchor", "id", "score"])

    order = [F.desc("score"), "id"]
    data = rows.select("id", "label", "vector")
    near = first_per_group(data.mapInArrow(likest, "anchor long, id long, score long"), ["anchor"], order, positives).toPandas()
    near = near.sort_values(["rank", "anchor"])
    waves = [near[near["rank"] == r] for r in sorted(set(near["rank"]))]

    def hardest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, others, scores in _tiles(batches, product, width, anchors):
            unlike = labels[part, None] != others
            for wave in waves:  # one positive of each anchor at a time
                own = wave[(wave["anchor"] >= part.start) & (wave["anchor"] < part.stop)]
                at, like = own["anchor"].to_numpy(), own["score"].to_numpy()
                some = scores[at - part.start]
                fits = unlike[at - part.start] & (some <= (highest * like // 100)[:, None]) & (some >= -(-lowest * like // 100)[:, None])
                row, column = best(np.where(fits, some, -np.inf), ids, negatives)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (at[row], own["rank"].to_numpy()[row], names[at[row]], own["id"].to_numpy()[row], like[row],
                                           ids[column], some[row, column].astype("i8"))],
                    ["anchor", "wave", "anchor_id", "positive_id", "positive_score", "id", "score"])

    pairs = data.mapInArrow(hardest, "anchor long, wave int, anchor_id long, positive_id long, positive_score long, id long, score long")
    return first_per_group(pairs, ["anchor", "wave"], order, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
