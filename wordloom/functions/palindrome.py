"""Palindrome keys, tests and lengths as column expressions.

A line is reduced to a *key* by one of several normalization modes; the line
is a palindrome when the key equals its reverse (Spark reverses strings by
code point) and its *length* is measured by one of several rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordloom.functions.text import (
    alnum_key,
    strip_edge_punct,
    strip_spaces,
    strip_whitespace,
)

#: normalization modes understood by :func:`palindrome_key`
IGNORE_MODES = ("space", "whitespace", "non_alnum", "edge_punct")
#: length rules understood by :func:`palindrome_length`
MEASURES = ("key", "raw", "no_space")


def palindrome_key(line: Column, ignore: str = "space", fold_case: bool = False) -> Column:
    """The normalized key of a line.

    * ``space``: every U+0020 removed;
    * ``whitespace``: every space, tab, LF, VT, FF and CR removed;
    * ``non_alnum``: only ASCII letters and digits kept;
    * ``edge_punct``: spaces removed, then the leading and trailing runs of
      characters that are not ASCII letters, digits or whitespace removed.

    ``fold_case`` lower-cases with Unicode rules first.
    """
    text = F.lower(line) if fold_case else line
    if ignore == "space":
        return strip_spaces(text)
    if ignore == "whitespace":
        return strip_whitespace(text)
    if ignore == "non_alnum":
        return alnum_key(text, fold_case=False)
    if ignore == "edge_punct":
        return strip_edge_punct(strip_spaces(text))
    raise ValueError(f"unknown ignore mode {ignore!r}; expected one of {IGNORE_MODES}")


def is_palindrome(key: Column) -> Column:
    """True when the key reads the same reversed (by code point)."""
    return key == F.reverse(key)


def palindrome_length(line: Column, key: Column, measure: str = "key") -> Column:
    """Length in code points: of the key, of the raw line, or of the line
    without U+0020 spaces."""
    if measure == "key":
        return F.char_length(key)
    if measure == "raw":
        return F.char_length(line)
    if measure == "no_space":
        return F.char_length(strip_spaces(line))
    raise ValueError(f"unknown measure {measure!r}; expected one of {MEASURES}")


def palindrome_score(key: Column) -> Column:
    """Key length when the key is a palindrome, otherwise 0 (null stays null)."""
    return F.when(is_palindrome(key), F.char_length(key)).otherwise(
        F.when(key.isNotNull(), F.lit(0))
    )
