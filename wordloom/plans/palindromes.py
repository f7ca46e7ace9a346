"""Palindromic lines: features, scores, and the longest ones under several
normalization and length rules.

The longest-palindrome answer is "all rows at the global maximum": a
partial/final ``max`` aggregate (one row) broadcast back to the filtered rows,
so no task ever holds more than its own partition and ties are all kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.palindrome import (
    is_palindrome,
    palindrome_key,
    palindrome_length,
    palindrome_score,
)
from wordloom.operators.ranking import arg_max, rows_at_max


def line_features(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """``(line_id, key, length, is_palindrome)`` with the space-free key."""
    keyed = lines.select(id_col, palindrome_key(F.col(line_col)).alias("key"))
    return keyed.select(
        id_col, "key",
        F.char_length("key").alias("length"),
        is_palindrome(F.col("key")).alias("is_palindrome"),
    )


def palindrome_scores(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """``(line_id, score)``: key length for a palindrome, 0 otherwise, null for null."""
    keyed = lines.select(id_col, palindrome_key(F.col(line_col)).alias("key"))
    return keyed.select(id_col, palindrome_score(F.col("key")).alias("score"))


def palindromes(lines: DataFrame, line_col: str = "line", ignore: str = "space",
                fold_case: bool = False, measure: str = "key", skip_empty: bool = False,
                keep: tuple[str, ...] | None = None) -> DataFrame:
    """Rows whose normalized key is a palindrome, with a ``length`` column.

    ``keep`` lists the input columns to return (all by default).
    """
    cols = list(keep) if keep is not None else lines.columns
    src = lines.where(F.col(line_col).isNotNull())
    if skip_empty:
        src = src.where(F.col(line_col) != F.lit(""))
    keyed = src.select(*cols, palindrome_key(F.col(line_col), ignore, fold_case).alias("__key"))
    if line_col not in cols:
        raise ValueError("the line column must be kept")
    return (keyed.where(is_palindrome(F.col("__key")))
            .select(*cols, palindrome_length(F.col(line_col), F.col("__key"), measure)
                    .cast("int").alias("length")))


def longest_palindromes(lines: DataFrame, line_col: str = "line", ignore: str = "space",
                        fold_case: bool = False, measure: str = "key",
                        distinct: bool = False, skip_empty: bool = False,
                        keep: tuple[str, ...] | None = None) -> DataFrame:
    """Palindromic rows of the greatest length, all ties kept.

    ``distinct`` reports each distinct line text once, as ``(line, length)``.
    """
    if distinct:
        keep = (line_col,)
    pals = palindromes(lines, line_col, ignore, fold_case, measure, skip_empty, keep)
    if distinct:
        pals = pals.distinct()
    return rows_at_max(pals, "length")


def longest_no_space(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Longest palindromes by the case-kept alphanumeric key, measured by the
    line without spaces; empty lines are not candidates."""
    return longest_palindromes(lines, line_col, ignore="non_alnum", fold_case=False,
                               measure="no_space", skip_empty=True,
                               keep=(id_col, line_col))


def longest_per_group(lines: DataFrame, group_col: str, id_col: str = "line_id",
                      line_col: str = "line") -> DataFrame:
    """For each group (file), its palindromic rows of the group's greatest length."""
    pals = palindromes(lines, line_col, keep=(group_col, id_col, line_col))
    return rows_at_max(pals, "length", by=[group_col])


def longest_palindrome_list(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row: the greatest length and every palindromic line of that length,
    sorted; ``(null, [])`` when there is no palindrome.

    The list holds only the tied lines, gathered by one final aggregate.
    """
    top = longest_palindromes(lines, line_col, keep=(line_col,))
    agg = top.agg(
        F.max("length").alias("length"),
        F.array_sort(F.collect_list(line_col)).alias("lines"),
    )
    return agg.select(F.col("length").cast("int").alias("length"), "lines")


def longest_arg_max(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """One longest palindromic row, ties broken by the smallest id."""
    pals = palindromes(lines, line_col, keep=(id_col, line_col))
    return arg_max(pals, "length", id_col).select(id_col, line_col, "length")


def length_histogram(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(length, lines)``: number of palindromic rows of each length."""
    pals = palindromes(lines, line_col, keep=(line_col,))
    return pals.groupBy("length").agg(F.count(F.lit(1)).alias("lines"))


def distinct_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(line, occurrences)`` over the non-null lines, compared exactly."""
    return (lines.where(F.col(line_col).isNotNull())
            .groupBy(line_col).agg(F.count(F.lit(1)).alias("occurrences")))


def palindrome_message(line: str = "line") -> F.Column:
    """The printed form of one answer line."""
    return F.concat(F.lit("The biggest palindrome sentence: <"), F.col(line), F.lit(">"))
