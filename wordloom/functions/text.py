"""Column expressions for tokenizing and normalizing text lines.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors; no Python is evaluated per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word character is an ASCII letter, an ASCII digit or '_' (Java's \w).
NON_WORD_RUN = "[^A-Za-z0-9_]+"

# The characters Java's \s matches: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def _empty_string_array() -> Column:
    return F.array().cast("array<string>")


def raw_split(line: Column, lower_case: bool = True, pattern: str = NON_WORD_RUN) -> Column:
    """Split a line at every match of ``pattern`` (by default a run of
    non-word characters; ``[^0-9]+`` or ``\\s+`` give other tokenizers),
    keeping every piece.

    This is the first half of :func:`with_tokens`; the second half drops the
    trailing empty piece the way ``java.lang.String.split`` does.
    """
    text = F.lower(line) if lower_case else line
    return F.split(text, pattern, -1)


def trim_split(pieces: Column) -> Column:
    """Apply Java's ``split`` rules to the output of :func:`raw_split`.

    * no delimiter at all (including the empty line): the pieces as they are,
      so an empty line yields one empty token;
    * a trailing delimiter run: drop the trailing empty piece;
    * a line made only of delimiters (``["", ""]``): no tokens.
    """
    n = F.size(pieces)
    return (
        F.when(n == 1, pieces)
        .when(F.element_at(pieces, -1) != F.lit(""), pieces)
        .when((n == 2) & (F.element_at(pieces, 1) == F.lit("")), _empty_string_array())
        .otherwise(F.slice(pieces, F.lit(1), n - 1))
    )


def with_tokens(df: DataFrame, line_col: str, out_col: str = "tokens",
                lower_case: bool = True, pattern: str = NON_WORD_RUN) -> DataFrame:
    """Add an array column of the line's word tokens.

    Tokens follow ``line.toLowerCase.split("\\\\W+")`` on the JVM: lower-case
    with Unicode rules (optional), split at runs of characters other than
    ASCII letters, digits and '_', keep a leading empty token, drop trailing
    ones. A null line gives a null array (no tokens when exploded).

    The split is computed in its own projection so the regex runs once per
    line even though the trimming rule reads it several times.
    """
    tmp = f"__{out_col}_pieces"
    return (
        df.withColumn(tmp, raw_split(F.col(line_col), lower_case, pattern))
        .withColumn(out_col, trim_split(F.col(tmp)))
        .drop(tmp)
    )


def explode_tokens(df: DataFrame, line_col: str, keep: list[str] | tuple = (),
                   token_col: str = "word", lower_case: bool = True,
                   with_position: bool = False, keep_empty: bool = True,
                   pattern: str = NON_WORD_RUN) -> DataFrame:
    """One row per token occurrence of ``line_col``.

    ``keep`` lists input columns carried along. With ``with_position`` a
    1-based ``pos`` column gives the token's index among the line's tokens
    (empty tokens included in the numbering).
    """
    toks = with_tokens(df.select(*keep, line_col), line_col, "__toks", lower_case, pattern)
    # The outer form plus a null filter keeps the optimizer from inferring a
    # non-empty-array filter below the generator, which would inline (and so
    # repeat) the regex split several times per line.
    if with_position:
        out = toks.select(*keep, F.posexplode_outer("__toks").alias("__pos0", token_col))
        out = out.where(F.col(token_col).isNotNull())
        out = out.withColumn("pos", (F.col("__pos0") + 1).cast("int")).drop("__pos0")
        out = out.select(*keep, "pos", token_col)
    else:
        out = toks.select(*keep, F.explode_outer("__toks").alias(token_col))
        out = out.where(F.col(token_col).isNotNull())
    if not keep_empty:
        out = out.where(F.col(token_col) != F.lit(""))
    return out


def is_digit_string(c: Column) -> Column:
    """True for a non-empty string of ASCII digits 0-9 only."""
    return c.rlike("^[0-9]+$")


def strip_spaces(c: Column) -> Column:
    """Remove every U+0020 space, keeping all other characters."""
    return F.replace(c, F.lit(" "), F.lit(""))


def strip_whitespace(c: Column) -> Column:
    """Remove spaces, tabs, line feeds, vertical tabs, form feeds and CRs."""
    return F.regexp_replace(c, WHITESPACE_CLASS, "")


def alnum_key(c: Column, fold_case: bool = True) -> Column:
    """Keep only ASCII letters and digits (after optional lower-casing)."""
    if fold_case:
        return F.regexp_replace(F.lower(c), "[^a-z0-9]", "")
    return F.regexp_replace(c, "[^A-Za-z0-9]", "")


def strip_edge_punct(c: Column) -> Column:
    """Remove the leading and trailing runs of characters that are neither
    ASCII letters, digits nor whitespace."""
    return F.regexp_replace(c, "^[^A-Za-z0-9\\s]+|[^A-Za-z0-9\\s]+\\z", "")
