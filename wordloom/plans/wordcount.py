"""Word count over text lines and the reports built on it.

Tokens are produced on the executors by :mod:`wordloom.functions.text`
(lower-case, split at runs of non-word characters, Java ``split`` rules for
empty pieces) and counted with a keyed aggregation whose partial
(map-side) stage collapses hot words before the shuffle, so a word holding a
third of all tokens costs one row per map task, not a third of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import explode_tokens, with_tokens
from wordloom.operators.ranking import top_with_ties
from wordloom.session import materialize
from wordloom.sources.sinks import (
    csv_pair_line,
    read_csv_pairs,
    read_tuple_pairs,
    tuple_pair_line,
    write_lines,
)


def tokens(lines: DataFrame, line_col: str = "line", keep_empty: bool = True,
           keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``word`` row per token occurrence (plus the ``keep`` columns)."""
    return explode_tokens(lines, line_col, keep=list(keep), token_col="word",
                          keep_empty=keep_empty)


def word_count(lines: DataFrame, line_col: str = "line", keep_empty: bool = True) -> DataFrame:
    """``(word, count)``: occurrences of every distinct token over all lines.

    With ``keep_empty`` the empty token (from blank lines and leading
    delimiters) is counted like any other word.
    """
    return (tokens(lines, line_col, keep_empty)
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def word_count_per_group(lines: DataFrame, group_col: str, line_col: str = "line",
                         keep_empty: bool = False) -> DataFrame:
    """``(group, word, count)``: word frequencies within each group (e.g. file)."""
    return (tokens(lines, line_col, keep_empty, keep=(group_col,))
            .groupBy(group_col, "word").agg(F.count(F.lit(1)).alias("count")))


def top_words(lines: DataFrame, n: int = 20, line_col: str = "line") -> DataFrame:
    """The ``n`` most frequent non-empty words with ``rank``; ties at the cut kept."""
    counts = word_count(lines, line_col, keep_empty=False)
    return top_with_ties(counts, "count", n).select("word", "count", "rank")


def word_totals(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row: tokens, distinct words, smallest and largest word count."""
    counts = word_count(lines, line_col, keep_empty=True)
    return counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("tokens"),
        F.count(F.lit(1)).cast("long").alias("words"),
        F.min("count").cast("long").alias("min_count"),
        F.max("count").cast("long").alias("max_count"),
    )


def frequent_words(lines: DataFrame, min_count: int = 100, line_col: str = "line") -> DataFrame:
    """Non-empty words occurring at least ``min_count`` times."""
    return word_count(lines, line_col, keep_empty=False).where(F.col("count") >= min_count)


def distinct_word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row ``n``: exact number of distinct non-empty words."""
    return (tokens(lines, line_col, keep_empty=False).select("word").distinct()
            .agg(F.count(F.lit(1)).cast("long").alias("n")))


def tokenize_lines(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """``(line_id, pos, token)``: every token occurrence with its 1-based position."""
    return explode_tokens(lines, line_col, keep=[id_col], token_col="token",
                          with_position=True)


def shared_vocabulary(a: DataFrame, b: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct non-empty words that occur in both line sets."""
    wa = tokens(a, line_col, keep_empty=False).select("word").distinct()
    wb = tokens(b, line_col, keep_empty=False).select("word").distinct()
    return wa.join(wb, "word", "left_semi")


def word_associations(lines: DataFrame, support: float = 0.001, id_col: str = "line_id",
                      line_col: str = "line") -> DataFrame:
    """``(word_a, word_b, lines, lift)``: pairs of different words that share at
    least ``support`` of the lines holding any word, with how much more often
    they do so than chance would have it.

    A pair can't be more frequent than its words, so only words with that
    support are paired. Their number is at most the mean number of different
    words in a line over ``support``, which also bounds the list of a long line.
    """
    bags = with_tokens(lines.select(id_col, line_col), line_col, "words").select(
        id_col, F.array_remove(F.array_distinct("words"), "").alias("words"))
    total = bags.agg(F.count_if(F.size("words") > 0)).first()[0]
    words = bags.select(id_col, F.explode_outer("words").alias("word")).where("word IS NOT NULL")
    enough = F.col("lines") >= total * F.lit(str(support)).cast("decimal(20,18)")
    frequent = materialize(words.groupBy("word").agg(F.count(F.lit(1)).alias("lines")).where(enough))
    held = words.join(frequent.select("word"), "word").groupBy(id_col).agg(
        F.array_sort(F.collect_list("word")).alias("words"))
    pairs = held.select("words", F.posexplode("words").alias("at", "word_a")).select(
        "word_a", F.explode(F.expr("slice(words, at + 2, size(words))")).alias("word_b"))
    shared = pairs.groupBy("word_a", "word_b").agg(F.count(F.lit(1)).alias("lines")).where(enough)
    alone = lambda side: frequent.select(F.col("word").alias(f"word_{side}"), F.col("lines").alias(f"lines_{side}"))
    lift = F.col("lines") * F.lit(float(total)) / (F.col("lines_a").cast("double") * F.col("lines_b"))
    return shared.join(alone("a"), "word_a").join(alone("b"), "word_b").select(
        "word_a", "word_b", "lines", lift.alias("lift"))


def word_count_job(spark: SparkSession, lines: DataFrame, out_path: str,
                   line_col: str = "line") -> DataFrame:
    """Count every token and write ``word,count`` lines (no header; the
    empty word is an empty field). Returns the rows as written."""
    counts = word_count(lines, line_col, keep_empty=True)
    write_lines(counts, csv_pair_line("word", "count"), out_path)
    return read_csv_pairs(spark, out_path)


def word_count_text_job(spark: SparkSession, lines: DataFrame, out_path: str,
                        line_col: str = "line") -> DataFrame:
    """Count every token and write ``(word,count)`` text lines. Returns the
    rows as written."""
    counts = word_count(lines, line_col, keep_empty=True)
    write_lines(counts, tuple_pair_line("word", "count"), out_path)
    return read_tuple_pairs(spark, out_path)
