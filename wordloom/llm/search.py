"""Ranked search: the texts that fit each query best by the words they share.

Every task turns its texts into lists of one word each, sorted by what the word
adds to a text's score, and reads these lists from the top ("no random
access"). What has been read is a lower bound of a text's score; what the
lists can still add gives an upper bound. As soon as no unread text can enter
the best ones, the rest of the lists is read for the remaining candidates only,
which settles their scores. The best of all tasks are ranked at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.ranking import first_per_group
from wordloom.session import materialize

#: Letters and digits in lower case and all bytes of other characters are part of words; the rest becomes a space.
FOLDED = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))
SEGMENT = 4_000_000  # word counts of texts that are searched together


def terms(text: bytes | None) -> list[bytes]:
    """The words of a text; only A-Z are put in lower case."""
    return (text or b"").translate(FOLDED).split()


def count_terms(df: DataFrame, row_id: str, text: str, known: dict[bytes, int]) -> DataFrame:
    """``id``, ``n`` (number of words), and how often the text has each of the
    ``known`` words (numbered from 1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                some = batch.slice(at, 512)
                sizes, codes = [], []
                for row, body in enumerate(some.column(1)):
                    words = terms(body.as_py())
                    sizes.append(len(words))
                    found = np.fromiter(filter(None, map(known.get, words)), dtype="i8")
                    codes.append(found + row * (len(known) + 1))
                code, held = np.unique(np.concatenate(codes), return_counts=True)
                row, term = np.divmod(code, len(known) + 1)
                ends = np.searchsorted(row, np.arange(len(some) + 1)).astype("i4")
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype("i4"))) for x in (term, held)]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(sizes, pa.int64()), *lists], ["id", "n", "terms", "counts"])

    kind = df.schema[row_id].dataType.simpleString()
    return df.select(F.col(row_id).alias("id"), F.col(text).cast("binary").alias("body")).mapInArrow(
        run, f"id {kind}, n long, terms array<int>, counts array<int>")


def best_texts(lists: list[tuple[np.ndarray, np.ndarray]], texts: int, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts that may be among the ``count`` best, all ties included, with
    their scores. ``lists`` holds texts and what they gain, greatest first; a
    score below ``least`` is of no use."""
    lower, read = np.zeros(texts, dtype="i8"), [0] * len(lists)
    level = max((int(gains[0]) for _, gains in lists), default=0)
    while True:
        level //= 2
        unread = 0
        for i, (rows, gains) in enumerate(lists):
            start, stop = read[i], int(np.searchsorted(-gains, -level, side="right"))
            lower[rows[start:stop]] += gains[start:stop]
            read[i] = stop
            unread += int(gains[stop]) if stop < len(gains) else 0
        if texts > count:
            least = max(least, int(np.partition(lower, -count)[-count]))
        if unread < least or not unread:
            break
    open_texts = lower + unread >= max(least, 1)
    for (rows, gains), start in zip(lists, read):
        wanted = np.flatnonzero(open_texts[rows[start:]]) + start
        lower[rows[wanted]] += gains[wanted]
    found = np.flatnonzero(open_texts & (lower >= max(least, 1)))
    return found, lower[found]


def search(df: DataFrame, row_id: str, text: str, items: DataFrame, item_id: str, item_text: str, *, count: int = 20,
           block_items: int = 20_000) -> DataFrame:
    """The ``count`` texts of ``df`` with the highest score for each row of
    ``items``: ``item_id``, ``rank`` (from 1), ``id`` and ``score``. Texts that
    share no word with the item are left out; equal scores are ordered by id.

    A word counts for more if fewer texts have it, and for less the longer the
    text is (all in whole numbers, see :func:`_search_block`); a word that an
    item repeats counts each time. Null texts have no words. Null ids come
    last, and repeated rows are ranked each. Tables without rows give an empty
    result. Items are taken in blocks of about ``block_items``, which every
    task gets; each block reads the texts once.
    """
    tests = items.select(F.col(item_id).alias("item_id"), F.col(item_text).cast("binary").alias("body")).where(F.col("body").isNotNull())
    blocks = -(-tests.count() // block_items)
    found = [_search_block(df, row_id, text, tests.where(F.pmod(F.xxhash64("item_id", "body"), F.lit(blocks)) == b), count)
             for b in range(blocks)]
    schema = (f"item_id {items.schema[item_id].dataType.simpleString()}, rank int, "
              f"id {df.schema[row_id].dataType.simpleString()}, score long")
    return reduce(DataFrame.union, found) if found else df.sparkSession.createDataFrame([], schema)


def _search_block(df: DataFrame, row_id: str, text: str, tests: DataFrame, count: int) -> DataFrame:
    block = tests.toArrow()
    wanted = [Counter(terms(body.as_py())) for body in block["body"]]
    known = {word: i for i, word in enumerate(sorted(set().union(*wanted)), 1)}
    counted = materialize(count_terms(df, row_id, text, known))
    texts, words = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(known) + 1, dtype="i8")
    for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * texts + 2) / (2 * holding + 1)))
    queries = [[(known[word], times) for word, times in words_of.items()] for words_of in wanted]

    def gains(n: np.ndarray, term: np.ndarray, held: np.ndarray) -> np.ndarray:
        """What a word adds: it grows with its number ever more slowly, and
        falls with the length of the text against the average."""
        length = 75 + 25 * n * texts // words
        return weights[term] * (1_000_000_000 * held // (1000 * held + 12 * length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.zeros(len(queries), dtype="i8")  # the score to beat, known from earlier texts
        for table in _segments(batches):
            lists = table.column(2)
            row = np.repeat(np.arange(len(table)), np.diff(lists.offsets.to_numpy()))
            term, held = lists.flatten().to_numpy(), table.column(3).flatten().to_numpy().astype("i8")
            gain = gains(table.column(1).to_numpy()[row], term, held)
            order = np.lexsort((-gain, term))
            row, gain = row[order], gain[order]
            ends = np.searchsorted(term[order], np.arange(len(weights) + 1))
            place = pc.rank(table.column(0), "ascending", null_placement="at_end", tiebreaker="first").to_numpy()
            for item, query in enumerate(queries):
                parts = [(slice(ends[t], ends[t + 1]), times) for t, times in query if ends[t] < ends[t + 1]]
                found, scores = best_texts([(row[p], gain[p] * times) for p, times in parts], len(table), count, least[item])
                first = np.lexsort((place[found], -scores))[:count]
                if len(first) == count:
                    least[item] = max(least[item], scores[first[-1]])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(first), item)), table.column(0).take(pa.array(found[first])),
                                                  pa.array(scores[first])], ["item", "id", "score"])

    kind = df.schema[row_id].dataType.simpleString()
    best = first_per_group(counted.mapInArrow(run, f"item long, id {kind}, score long"), ["item"],
                           [F.desc("score"), F.asc_nulls_last("id")], count)
    names = df.sparkSession.createDataFrame(pa.table({"item": np.arange(len(block)), "item_id": block["item_id"]}))
    return best.join(F.broadcast(names), "item").select("item_id", "rank", "id", "score")  # one row per item of the block


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join batches as long as they hold few word counts."""
    parts, held = [], 0
    for batch in batches:
        parts.append(batch)
        held += len(batch.column(2).flatten()) + len(batch)
        if held >= SEGMENT:
            yield pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
            parts, held = [], 0
    if held:
        yield pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
