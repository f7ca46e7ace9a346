"""Approximate and statistical answers over the text corpora: distinct-count
sketches, bounded-memory frequent words, sample-based word counts and a
maximum-likelihood Zipf exponent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.plans.semordnilaps import odd_tokens_of
from wordloom.plans.wordcount import tokens, word_count
from wordloom.session import materialize


def approx_distinct_words(lines: DataFrame, line_col: str = "line", rsd: float = 0.01) -> DataFrame:
    """One row ``n_estimate``: HyperLogLog++ estimate of the distinct
    non-empty words (relative standard deviation ``rsd``)."""
    w = tokens(lines, line_col, keep_empty=False)
    return w.agg(F.approx_count_distinct("word", rsd).cast("long").alias("n_estimate"))


def approx_distinct_odd_tokens(lines: DataFrame, line_col: str = "line", rsd: float = 0.01) -> DataFrame:
    """One row ``n_estimate``: estimated number of distinct odd digit tokens."""
    t = odd_tokens_of(lines, line_col)
    return t.agg(F.approx_count_distinct("token", rsd).cast("long").alias("n_estimate"))


def approx_top_words(lines: DataFrame, n: int = 20, line_col: str = "line",
                     tracked: int = 10000, max_rows: int = 40) -> DataFrame:
    """``(word, count_estimate)``: frequent non-empty words from a mergeable
    frequent-items sketch (``approx_top_k``) tracking ``tracked`` items per
    partial aggregate, so memory stays bounded however many words there are.

    The sketch's estimates are within 3.5 / tracked of the token count N of
    the true counts. Every word whose estimate is within 0.001 * N of the
    n-th largest estimate is returned, at most ``max_rows`` of them.
    """
    w = tokens(lines, line_col, keep_empty=False)
    sk = w.agg(F.expr(f"approx_top_k(word, {max_rows}, {tracked})").alias("__top"),
               F.count(F.lit(1)).alias("__n"))
    # largest estimate first; the n-th one sets the cut, all in the one row
    ranked = F.sort_array(F.transform("__top", lambda t: F.struct(
        t["count"].alias("c"), t["item"].alias("w"))), asc=False)
    cut = F.when(F.size(ranked) > 0,
                 F.element_at(ranked, F.least(F.size(ranked), F.lit(n)))["c"])
    kept = F.filter(ranked, lambda t: t["c"] >= cut - F.lit(0.001) * F.col("__n"))
    return sk.select(F.explode(kept).alias("__t")).select(
        F.col("__t.w").alias("word"), F.col("__t.c").cast("long").alias("count_estimate"))


def keep_fraction(key: F.Column, fraction: float, seed: int) -> F.Column:
    """True for about ``fraction`` of the keys, chosen by a seeded 64-bit hash
    of the key, so the same rows are kept for the same seed on any partitioning."""
    h = F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    return (h.cast("double") / F.lit(float(1 << 53))) < F.lit(fraction)


def sampled_word_count(lines: DataFrame, fraction: float = 0.1, seed: int = 42,
                       id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """``(word, count_estimate)``: non-empty word counts over a Bernoulli
    sample of lines, scaled up by 1 / fraction and rounded."""
    kept = lines.where(keep_fraction(F.col(id_col), fraction, seed))
    counts = word_count(kept, line_col, keep_empty=False)
    return counts.select("word", F.round(F.col("count") / F.lit(fraction)).cast("long")
                         .alias("count_estimate"))


def zipf_exponent_fit(spark: SparkSession, lines: DataFrame, line_col: str = "line",
                      s_max: float = 20.0, tolerance: float = 1e-10) -> DataFrame:
    """One row ``(s, words, tokens)``: the Zipf exponent in [0, ``s_max``] that
    maximizes the likelihood of the word frequencies, with ranks by count
    (0 for a single word, null for none).

    The log-likelihood -s*A - N*ln(H(s)) is concave in s. Newton steps, halving
    the bracket where one leaves it, find the root of its derivative; each step
    is one aggregate over the ranks.
    """
    counts = word_count(lines, line_col, keep_empty=False)
    # Words of equal count hold a block of ranks (r, r + m] whatever their
    # order. There are at most sqrt(2N) different counts.
    per_count = counts.groupBy("count").agg(F.count(F.lit(1)).alias("m"))
    w = Window.orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = materialize(per_count.select("count", "m", F.coalesce(F.sum("m").over(w), F.lit(0)).alias("r")))
    totals = blocks.agg(F.sum("m").alias("words"), F.sum(F.col("count") * F.col("m")).alias("tokens")).first()
    if not totals.words:
        return spark.createDataFrame([(None, 0, 0)], "s double, words long, tokens long")
    s = 0.0
    if totals.words > 1:
        weight = _weighted_log_rank(blocks)
        ranks = spark.range(1, totals.words + 1).select(F.log("id").alias("x"))
        lo, hi, s, step = 0.0, s_max, min(1.0, s_max), s_max
        while abs(step) > tolerance:
            p = F.exp(-s * F.col("x"))
            h, g, k = ranks.agg(F.sum(p), F.sum(p * F.col("x")), F.sum(p * F.col("x") * F.col("x"))).first()
            slope, bend = totals.tokens * g / h - weight, totals.tokens * ((g / h) ** 2 - k / h)
            lo, hi = (s, hi) if slope > 0 else (lo, s)
            after = s - slope / bend if bend < 0 else lo
            after = after if lo <= after <= hi else (lo + hi) / 2
            s, step = after, after - s
    return spark.createDataFrame([(s, totals.words, totals.tokens)], "s double, words long, tokens long")


def _weighted_log_rank(blocks: DataFrame, piece: int = 1 << 16) -> float:
    """Sum over all ranks of count(rank) * ln(rank). Long blocks are cut into
    pieces, spread over the tasks, before their ranks are listed."""
    last = F.col("r") + F.col("m")
    pieces = blocks.select("count", last.alias("last"), F.explode(F.sequence(F.col("r") + 1, last, F.lit(piece))).alias("first"))
    ranks = pieces.repartition("first").select(
        "count", F.explode(F.sequence("first", F.least(F.col("first") + piece - 1, "last"))).alias("rank"))
    return ranks.agg(F.sum(F.col("count") * F.log("rank"))).first()[0]
