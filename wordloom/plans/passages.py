"""Palindromes hidden in running text, which may cross words and lines.

The letters and digits of a file follow each other without the line breaks. They
are cut into blocks, each with some text of its neighbours, and a task finds the
longest palindromes around the centres of its own block. Few are longer than the
text around a block; files with such a one are searched again in wider blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.ordered import in_ranges, with_running_sum
from wordloom.operators.ranking import rows_at_max
from wordloom.session import materialize

GROWN = 64  # letters on each side up to which all centres grow together


def radii(codes: np.ndarray, even: int) -> np.ndarray:
    """Letters from each centre to the end of its longest palindrome (Manacher's
    algorithm, linear in the text). The ends of ``codes`` match nothing. With
    ``even`` = 1, a centre lies before its letter and not on it."""
    text, out = codes.tolist(), [0] * len(codes)
    left, right = 0, -1  # the palindrome that reaches farthest
    for i in range(1, len(text) - 1):
        k = min(out[left + right - i + even], right - i + 1) if i <= right else 1 - even
        while text[i + k] == text[i - k - even]:
            k += 1
        out[i] = k
        if i + k - 1 > right:
            left, right = i - k + 1 - even, i + k - 1
    return np.array(out)


def longest_in(text: bytes, first: int, last: int) -> tuple[int, np.ndarray]:
    """Length and starts of the longest palindromes of ``text`` whose centres
    lie from ``first`` up to ``last``. Few centres outlive the first letters, so
    all grow together at first."""
    codes = np.frombuffer(b"\0" + text + b"\1", dtype="u1")
    best, starts = 0, np.zeros(0, dtype="i8")
    for even in (0, 1):
        centres, k = np.arange(first + 1, last + 1), 1 - even
        while len(alive := centres[codes[centres + k] == codes[centres - k - even]]) and k < GROWN:
            centres, k = alive, k + 1
        if len(alive):
            reached = radii(codes, even)[alive]
            k = int(reached.max())
            centres = alive[reached == k]
        if 2 * k - 1 + even > best and len(centres):
            best, starts = 2 * k - 1 + even, centres - k - even
    return best, starts


def _in_blocks(text: DataFrame, block: int, around: int) -> DataFrame:
    """The longest palindromes of each block of ``text`` (path, line_id, kept,
    below, upto); ``cut`` marks blocks that need more text around them."""
    blocks = F.sequence(F.greatest(F.expr(f"(below - {around}) div {block}"), F.lit(0)), F.expr(f"(upto - 1 + {around}) div {block}"))

    def piece(number):
        start = F.greatest(F.col("below"), number * block - around)
        end = F.least(F.col("upto"), (number + 1) * block + around)
        # As bytes, so that a piece of a very long line is found without counting letters.
        own = F.substring(F.col("kept").cast("binary"), (start - F.col("below") + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))
        return F.struct(number.alias("block"), start.alias("at"), "line_id", own.cast("string").alias("piece"))

    pieces = text.select("path", F.explode(F.transform(blocks, piece)).alias("p")).select("path", "p.*").where("piece != ''")
    whole = pieces.groupBy("path", "block").agg(F.array_sort(F.collect_list(F.struct("at", "line_id", "piece"))).alias("p")).select(
        "path", "block", F.col("p.at").alias("at"), F.col("p.line_id").alias("line_id"), F.array_join("p.piece", "").alias("text"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                own, begin, size = row.block * block, int(row.at[0]), len(row.text)
                first, last = max(own - begin, 0), min(own + block - begin, size)
                if first >= last:
                    continue
                length, starts = longest_in(row.text.encode(), first, last)
                cut = length >= 2 * around and (begin == own - around or begin + size == own + block + around)
                starts = starts[:1] if cut else starts
                yield pd.DataFrame({"path": row.path, "start": begin + starts, "length": length,
                                    "passage": [row.text[s : s + length] for s in starts.tolist()],
                                    "line_id": row.line_id[np.searchsorted(row.at, begin + starts, side="right") - 1], "cut": cut})

    return whole.mapInPandas(search, "path string, start long, length long, passage string, line_id long, cut boolean")


def palindromic_passages(lines: DataFrame, *, block: int = 1 << 18, around: int = 1 << 10) -> DataFrame:
    """The longest palindromes of each file: ``path``, ``start`` (position among
    the file's letters and digits, from 1), ``length``, ``passage`` and
    ``line_id`` (the line that holds its first character).

    Case and all characters but ASCII letters and digits are ignored. A passage
    may begin and end inside words, and all of the greatest length come out,
    also if they overlap. Files without letters or digits give no rows.

    A task holds ``block`` letters and ``around`` more on each side, or a small
    multiple of the longest palindrome where that is longer.
    """
    kept = F.regexp_replace(F.lower("line"), "[^a-z0-9]", "")
    order = ["path", "line_no", "line_id"]
    rows = lines.select(*order, kept.alias("kept")).where("kept != ''").withColumn("n", F.length("kept"))
    text = materialize(with_running_sum(in_ranges(rows, order), "n", order, block="block").select("path", "line_id", "kept", "below", "upto"))
    files, found = text.groupBy("path").agg(F.min("below").alias("begin")), []
    while True:
        part = materialize(_in_blocks(text, block, around))
        wider = part.where("cut").select("path").distinct()
        found.append(part.join(wider, "path", "left_anti"))
        if wider.isEmpty():
            break
        text = text.join(wider, "path", "left_semi")
        around *= 8
        block = max(block, around)
    longest = rows_at_max(reduce(DataFrame.union, found), "length", by=["path"])
    return longest.join(files, "path").select("path", (F.col("start") - F.col("begin") + 1).alias("start"), "length", "passage", "line_id")
