"""Find test items of benchmarks in training texts, also edited copies.

All word n-grams of an item serve as seeds. Where a text holds a rare one, it is
compared with the items that have it. A phrase that many items share, such as
"which of the following", says little about any of them: there, only the items
that have enough further words in common with the passage are looked at. What is
left goes through a Smith-Waterman alignment of words, which tolerates words
that were replaced, added or left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.batches import Names, mixed, slices

FILTER_BITS = 22
ALIGNED_CELLS = 2_000_000  # cells of the alignment matrices held at once
PAIRS = 500_000  # places where a text and an item share an n-gram, held at once
MARKS = 512  # groups of words by which passages are compared with items first
RARE = 32  # items up to which an n-gram counts as rare
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words of ``texts``, lower-cased and without punctuation,
    and the number of words before each text and after the last."""
    parts = [text.lower().encode("utf-8", "surrogatepass") for text in texts]
    raw = np.frombuffer(b" " + b" ".join(parts) + b" ", dtype="u1")
    edges = np.flatnonzero(np.diff(WORD_BYTES[raw].view("i1"))) + 1
    starts, ends = edges[::2], edges[1::2]
    limits = np.cumsum([1, *(len(p) + 1 for p in parts)])
    return Names(raw).of(starts, ends), np.searchsorted(starts, limits)


def ngrams(codes: np.ndarray, limits: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the word n-grams within each text and where they start."""
    count = max(0, len(codes) - n + 1)
    grams = reduce(lambda out, i: mixed(out + codes[i : i + count]), range(1, n), codes[:count])
    ends = np.repeat(limits[1:], np.diff(limits))[:count]
    whole = np.flatnonzero(np.arange(count) + n <= ends)
    return grams[whole], whole


def word_marks(codes: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Text x group of words: whether the text has a word of the group."""
    marks = np.zeros((len(limits) - 1, MARKS), dtype=bool)
    marks[np.repeat(np.arange(len(marks)), np.diff(limits)), codes % np.uint64(MARKS)] = True
    return marks


def slack(size: np.ndarray | int) -> np.ndarray | int:
    """Words by which a passage may be longer than its item, at each end."""
    return size // 2 + 4


@dataclass(frozen=True)
class Seeds:
    """n-grams (``grams``, sorted, small items first), and the item and place
    each comes from; ``size`` and ``needed`` (words that a match has at least)
    are those of the item."""

    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    size: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, limits: np.ndarray, n: int, least: float, least_words: int) -> Seeds:
        grams, starts = ngrams(codes, limits, n)
        item = np.searchsorted(limits, starts, side="right") - 1
        size = np.diff(limits)[item]
        order = np.lexsort((size, grams))
        needed = np.maximum(least * size, np.minimum(size, least_words))
        return cls(grams[order], item[order], (starts - limits[item])[order], size[order], needed[order])

    def pairs(self, places: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each of ``places`` with each of its seeds, ``low`` to ``high``, in parts."""
        ends = np.cumsum(high - low)
        for start in range(0, int(ends[-1]) if len(ends) else 0, PAIRS):
            pair = np.arange(start, min(start + PAIRS, int(ends[-1])))
            gram = np.searchsorted(ends, pair, side="right")
            yield places[gram], high[gram] - ends[gram] + pair

    def table(self) -> np.ndarray:
        """Which leading bits the seeds have: most other n-grams end here."""
        table = np.zeros(1 << FILTER_BITS, dtype=bool)
        table[self.grams >> np.uint64(64 - FILTER_BITS)] = True
        return table


def similar_sizes(seeds: Seeds, marks: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The seeds ``low`` to ``high`` in parts with items of similar size: the
    first seed, the greatest size, and per seed the item's groups of words as
    bits and how many of them a match has at least."""
    size = seeds.size[low:high]
    cuts = np.flatnonzero(np.diff(np.log2(size).astype(int), prepend=-1, append=-1))
    for start, end in zip(cuts[:-1], cuts[1:]):
        part = slice(low + start, low + end)
        groups = marks[seeds.item[part]]
        # Words of the same group count once, so take off those that an item repeats.
        needed = seeds.needed[part] - (size[start:end] - groups.sum(axis=1))
        yield int(low + start), int(size[end - 1]), np.packbits(groups, axis=1).view("u8"), needed


def seeded(body: np.ndarray, ends: np.ndarray, n: int, seeds: Seeds, table: np.ndarray, marks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places where the texts ``body`` share an n-gram with an item, and the
    seed. Of the items that share a common n-gram, those with too few words
    near the place are left out."""
    grams, starts = ngrams(body, ends, n)
    found = np.flatnonzero(table[grams >> np.uint64(64 - FILTER_BITS)])
    low, high = (np.searchsorted(seeds.grams, grams[found], side=s) for s in ("left", "right"))
    rare = high - low <= RARE
    yield from seeds.pairs(starts[found[rare]], low[rare], high[rare])

    places, low, high = starts[found[~rare]], low[~rare], high[~rare]
    row = np.searchsorted(ends, places, side="right") - 1
    held, n_held = [], 0
    for phrase in np.unique(low):
        same = np.flatnonzero(low == phrase)
        for first, size, bits, needed in similar_sizes(seeds, marks, phrase, high[same[0]]):
            reach = size + slack(size)
            for at, start, end in zip(places[same], ends[row[same]], ends[row[same] + 1]):
                passage = np.zeros(MARKS, dtype=bool)
                passage[body[max(start, at - reach) : min(end, at + reach)] % np.uint64(MARKS)] = True
                shared = np.bitwise_count(bits & np.packbits(passage).view("u8")).sum(axis=1)
                seed = first + np.flatnonzero(shared >= needed)
                if len(seed):
                    held.append((np.full(len(seed), at), seed))
                    n_held += len(seed)
                if n_held >= PAIRS:
                    yield tuple(map(np.concatenate, zip(*held)))
                    held, n_held = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def align(items: np.ndarray, passages: np.ndarray, match: int = 1, edit: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smith-Waterman scores of each row of ``items`` with the same row of
    ``passages``, and where the best alignment ends in both. A word in common
    adds ``match``; a replaced, added or missing word takes off ``edit``."""
    n, width = passages.shape
    steps = edit * np.arange(width, dtype="i4")
    last, best = np.zeros((n, width + 1), dtype="i4"), np.zeros(n, dtype="i4")
    item_end, end = np.zeros(n, dtype="i4"), np.zeros(n, dtype="i4")
    for j in range(items.shape[1]):
        change = np.where(passages == items[:, j : j + 1], match, -edit)
        cell = np.maximum(np.maximum(last[:, :-1] + change, last[:, 1:] - edit), 0)
        cell = np.maximum.accumulate(cell + steps, axis=1) - steps
        top = cell.argmax(axis=1)
        score = cell[np.arange(n), top]
        better = score > best
        best[better], item_end[better], end[better] = score[better], j, top[better]
        last[:, 1:] = cell
    return best, item_end, end


def matched_words(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Words in common in the best alignment of each row; of equal scores, the
    one with the most."""
    unit = items.shape[1] + 1
    return align(items, passages, unit + 1, unit)[0] % unit


def padded(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, filler: int) -> np.ndarray:
    """Rows ``codes[start:end]``, filled up at the end."""
    at = starts[:, None] + np.arange(max(1, (ends - starts).max()))
    return np.where(at < ends[:, None], codes[np.minimum(at, len(codes) - 1)], np.uint64(filler))


def backwards(rows: np.ndarray, ends: np.ndarray, filler: int) -> np.ndarray:
    """Each row up to and including its end, reversed."""
    at = ends[:, None] - np.arange(rows.shape[1])
    return np.where(at >= 0, np.take_along_axis(rows, np.maximum(at, 0), axis=1), np.uint64(filler))


def find_items(df: DataFrame, row_id: str, text: str, items: DataFrame, item_id: str, item_text: str, *, n: int = 3,
               least_score: float = 0.4, least_words: int = 6, block_items: int = 20_000) -> DataFrame:
    """Rows of ``df`` that hold an item of ``items``: ``id``, ``item_id``,
    ``score`` (alignment score over the item's number of words, 1 for a full
    copy), and ``first_word`` and ``last_word`` (positions in the text) of the
    best match. One row per text and item of at least ``least_score`` with
    ``least_words`` words in common, or all words of a shorter item: a few
    common words in a row don't make a short item.

    A match shares at least one run of ``n`` words with the item. How often an
    item stands in the texts makes no difference.

    Whole texts are searched. Null texts hold nothing, and items that are null
    or have fewer than ``n`` words are not found. Items with equal texts are
    found each, and repeated rows are reported each. Tables without rows give
    an empty result. Items are taken in blocks of about ``block_items``, so a
    task's memory is bounded for any number of them; each block reads the
    texts once.
    """
    rows = df.select(F.col(row_id).alias("id"), F.col(text).alias("body")).where(F.col("body").isNotNull())
    tests = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("body")).where(F.col("body").isNotNull())
    blocks = max(1, -(-tests.count() // block_items))
    schema = (f"id {df.schema[row_id].dataType.simpleString()}, item_id {items.schema[item_id].dataType.simpleString()}, "
              "score double, first_word long, last_word long")
    found = []
    for block in range(blocks):
        part = tests.where(F.pmod(F.xxhash64("item_id", "body"), F.lit(blocks)) == block).toPandas()
        if len(part):
            found.append(_find_block(rows, part, schema, n, least_score, least_words))
    return reduce(DataFrame.union, found) if found else df.sparkSession.createDataFrame([], schema)


def _find_block(rows: DataFrame, tests: pd.DataFrame, schema: str, n: int, least: float, least_words: int) -> DataFrame:
    codes, limits = words(tests["body"].tolist())
    seeds, names = Seeds.of(codes, limits, n, least, least_words), tests["item_id"].to_numpy()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, marks = seeds.table(), word_marks(codes, limits)
        for b in batches:
            done = 0
            for part in slices(b["body"].tolist()):
                body, ends = words(part)
                found = []
                for at, seed in seeded(body, ends, n, seeds, table, marks):
                    row = np.searchsorted(ends, at, side="right") - 1
                    found.append(_aligned(body, ends, row, seeds.item[seed], at - seeds.place[seed], codes, limits, marks,
                                          least, least_words))
                if found:
                    out = best_matches(found)
                    yield pd.DataFrame({"id": b["id"].iloc[done + out["row"]].to_numpy(), "item_id": names[out["item"]],
                                        "score": out["score"], "first_word": out["first"], "last_word": out["last"]})
                done += len(part)

    return rows.mapInPandas(search, schema)


def best_matches(found: list[pd.DataFrame]) -> pd.DataFrame:
    """The best match of each text and item."""
    order = ["row", "item", "score", "first"]
    return pd.concat(found).sort_values(order, ascending=[True, True, False, True]).drop_duplicates(["row", "item"])


def _aligned(body: np.ndarray, ends: np.ndarray, row: np.ndarray, item: np.ndarray, offset: np.ndarray, codes: np.ndarray,
             limits: np.ndarray, marks: np.ndarray, least: float, least_words: int) -> pd.DataFrame:
    """Align each item with the texts around its seeds (``offset`` is where
    the item would start) and keep the best match of each text and item."""
    size = np.diff(limits)[item]
    near = pd.DataFrame({"row": row, "item": item, "size": size, "at": offset, "step": offset // (size // 4 + 1)})
    near = near.drop_duplicates(["row", "item", "step"]).sort_values("size", ignore_index=True)
    found = []
    start = 0
    while start < len(near):  # rows of similar size together
        stop = start + 1
        while stop < len(near) and (stop + 1 - start) * 2 * int(near["size"].iat[stop]) <= ALIGNED_CELLS // 8:
            stop = min(len(near), stop + 256)
        part = near.iloc[start:stop]
        row, item, size, at = (part[c].to_numpy() for c in ("row", "item", "size", "at"))
        low, high = np.maximum(at - slack(size), ends[row]), np.minimum(at + size + slack(size), ends[row + 1])
        passages = padded(body, low, high, 1)
        needed = np.minimum(size, least_words)
        # A score needs as many words of the item at least.
        near_enough = np.flatnonzero(marks[item[:, None], passages % np.uint64(MARKS)].sum(axis=1) >= np.maximum(least * size, needed))
        start = stop
        if not len(near_enough):
            continue
        row, item, size, low, needed, passages = (x[near_enough] for x in (row, item, size, low, needed, passages))
        tests = padded(codes, limits[item], limits[item + 1], 0)
        score, item_end, end = align(tests, passages)
        enough = score >= least * size
        unsure = np.flatnonzero(enough & (score < needed))  # edits lower the score, not the words in common
        if len(unsure):
            enough[unsure] = matched_words(tests[unsure], passages[unsure]) >= needed[unsure]
        good = np.flatnonzero(enough)
        if len(good):
            back = align(backwards(tests[good], item_end[good], 0), backwards(passages[good], end[good], 1))
            last = low[good] + end[good] - ends[row[good]]
            found.append(pd.DataFrame({"row": row[good], "item": item[good], "score": score[good] / size[good],
                                       "first": last - back[2], "last": last}))
    if not found:
        return pd.DataFrame({"row": np.zeros(0, int), "item": np.zeros(0, int), "score": [], "first": np.zeros(0, int), "last": np.zeros(0, int)})
    return best_matches(found)
