"""Odd semordnilaps: odd numbers whose digit reversal is also an odd number of
the same input.

The core is one keyed aggregation on the *reversal class* of a token (the
smaller of the token and its reversal). A class holds at most two distinct
tokens, so per class it is enough to count occurrences of the smaller and the
larger member; the partial aggregate collapses repeated tokens map-side before
the single shuffle. Every answer of this module (the count, the list, the
classes, the occurrence pairs) is derived from that one table, with no
self-join and no group that can grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.numbers import (
    both_ends_odd,
    last_digit_odd,
    reverse_number,
    reversal_key,
    strip_leading_zeros,
    to_long,
)
from wordloom.functions.text import explode_tokens, is_digit_string


def digit_tokens(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (),
                 with_position: bool = False) -> DataFrame:
    """One ``token`` row per digit-only token occurrence (case kept, split at
    runs of non-word characters; ``pos`` counts every token of the line)."""
    toks = explode_tokens(lines, line_col, keep=list(keep), token_col="token",
                          lower_case=False, with_position=with_position)
    return toks.where(is_digit_string(F.col("token")))


def odd_tokens_of(lines: DataFrame, line_col: str = "line", numeric: bool = False,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of tokens whose last digit is odd. With ``numeric`` the
    token is replaced by its value (leading zeros stripped)."""
    toks = digit_tokens(lines, line_col, keep)
    if numeric:
        toks = toks.withColumn("token", strip_leading_zeros(F.col("token")))
    return toks.where(last_digit_odd(F.col("token")))


def semordnilap_candidates(lines: DataFrame, line_col: str, numeric: bool = False,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Odd tokens that can have an odd reversal: the first digit is odd too.

    A token with an even first digit has an even reversal, so neither it nor
    its class can ever count; dropping it before the shuffle removes about
    half of the odd tokens.
    """
    return odd_tokens_of(lines, line_col, numeric, keep).where(both_ends_odd(F.col("token")))


def reversal_class_counts(odd: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Per reversal class (and optional group): occurrences of the smaller
    member (``occ_lo``) and of the larger member (``occ_hi``)."""
    keyed = odd.select(*group, "token", reversal_key(F.col("token")).alias("class_key"))
    return keyed.groupBy(*group, "class_key").agg(
        F.count_if(F.col("token") == F.col("class_key")).alias("occ_lo"),
        F.count_if(F.col("token") != F.col("class_key")).alias("occ_hi"),
    )


def _classify(counts: DataFrame) -> DataFrame:
    """Add ``is_self`` and ``members`` (tokens of the class that count)."""
    is_self = F.col("class_key") == F.reverse(F.col("class_key"))
    members = (F.when(is_self, F.lit(1))
               .when((F.col("occ_lo") > 0) & (F.col("occ_hi") > 0), F.lit(2))
               .otherwise(F.lit(0)))
    return counts.withColumn("is_self", is_self).withColumn("members", members.cast("long"))


def reversal_classes(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(class_key, is_self, members, occurrences)`` for every class holding a
    token whose reversal is also present."""
    cls = _classify(reversal_class_counts(semordnilap_candidates(lines, line_col)))
    return cls.where(F.col("members") > 0).select(
        "class_key", "is_self", "members",
        (F.col("occ_lo") + F.col("occ_hi")).alias("occurrences"),
    )


def count_semordnilaps(lines: DataFrame, line_col: str = "line", numeric: bool = False) -> DataFrame:
    """One row ``n``: distinct odd tokens whose reversal is an odd token too."""
    cls = _classify(reversal_class_counts(semordnilap_candidates(lines, line_col, numeric)))
    return cls.agg(F.coalesce(F.sum("members"), F.lit(0)).cast("long").alias("n"))


def count_semordnilaps_per_group(lines: DataFrame, group_col: str,
                                 line_col: str = "line") -> DataFrame:
    """``(group, n)``: the count computed within each group (e.g. file); every
    group with at least one row appears, possibly with 0."""
    cls = _classify(reversal_class_counts(semordnilap_candidates(lines, line_col, keep=(group_col,)),
                                          group=(group_col,)))
    per = cls.groupBy(group_col).agg(F.sum("members").alias("n"))
    groups = lines.select(group_col).distinct()
    return groups.join(per, group_col, "left").select(
        group_col, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def semordnilap_pairs(lines: DataFrame, line_col: str = "line", numeric: bool = False) -> DataFrame:
    """``(token, partner, pair_count)``: each qualifying token with its reversal
    and the number of occurrence pairs a join on reversal would produce.
    With ``numeric`` tokens are compared by value (leading zeros dropped)."""
    cls = _classify(reversal_class_counts(semordnilap_candidates(lines, line_col, numeric)))
    cls = cls.where(F.col("members") > 0)
    lo = F.col("class_key")
    hi = F.reverse(F.col("class_key"))
    pair = F.col("occ_lo") * F.col("occ_hi")
    rows = F.when(
        F.col("is_self"),
        F.array(F.struct(lo.alias("token"), lo.alias("partner"),
                         (F.col("occ_lo") * F.col("occ_lo")).alias("pair_count"))),
    ).otherwise(F.array(
        F.struct(lo.alias("token"), hi.alias("partner"), pair.alias("pair_count")),
        F.struct(hi.alias("token"), lo.alias("partner"), pair.alias("pair_count")),
    ))
    return cls.select(F.explode(rows).alias("r")).select(
        "r.token", "r.partner", F.col("r.pair_count").cast("long").alias("pair_count"))


def semordnilaps(lines: DataFrame, line_col: str = "line", numeric: bool = False) -> DataFrame:
    """``(token, reversed)`` for every qualifying token; closed under reversal."""
    pairs = semordnilap_pairs(lines, line_col, numeric)
    return pairs.select("token", F.col("partner").alias("reversed"))


def tokens_with_reversal(lines: DataFrame, id_col: str = "line_id",
                         line_col: str = "line") -> DataFrame:
    """``(line_id, pos, token)``: every occurrence of a qualifying token.

    A semi-join against the qualifying tokens; at runtime the planner
    broadcasts that set when it is measured small and otherwise shuffles, with
    skew splitting for hot tokens.
    """
    occ = digit_tokens(lines, line_col, keep=(id_col,), with_position=True)
    occ = occ.where(both_ends_odd(F.col("token")))
    good = semordnilaps(lines, line_col).select("token")
    return occ.join(good, "token", "left_semi").select(id_col, "pos", "token")


def token_reversals(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Two rows per digit token occurrence: the token and its reversal."""
    occ = digit_tokens(lines, line_col, keep=(id_col,), with_position=True)
    both = F.array(
        F.struct(F.lit(False).alias("is_reversal"), F.col("token").alias("value")),
        F.struct(F.lit(True).alias("is_reversal"), F.reverse("token").alias("value")),
    )
    return occ.select(id_col, "pos", F.explode(both).alias("r")).select(
        id_col, "pos", "r.is_reversal", "r.value")


def odd_ended_tokens(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(token, occurrences)`` for distinct tokens with odd first and last digit."""
    toks = digit_tokens(lines, line_col).where(both_ends_odd(F.col("token")))
    return toks.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))


def numeric_reversals(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(token, value, reversed_value)`` per distinct digit token."""
    toks = digit_tokens(lines, line_col).select("token").distinct()
    valued = toks.withColumn("value", to_long(F.col("token")))
    return valued.withColumn("reversed_value", reverse_number(F.col("value")))


def semordnilap_message(n: str = "n") -> F.Column:
    """The printed form of the count."""
    return F.concat(F.lit("The result is "), F.col(n).cast("string"))
