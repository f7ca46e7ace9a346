"""Corpora with the word frequencies of real text.

The words of a corpus are put in a row, each as long as its count, and every
position of the new corpus draws a point on that row. Draws depend on seed and
position only, so the same rows come out however the work is divided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.ranhash import with_uniform
from wordloom.operators.ordered import in_ranges, with_running_sum
from wordloom.plans.generator import DEFAULT_SEED, positions
from wordloom.session import materialize
from wordloom.sources.sinks import write_lines

#: stretches of the row of words that every task gets for the frequent words
COMMON_STRETCHES = 1 << 21
#: length of a stretch on which rare words are looked up
RARE_STRETCH = 64


def word_intervals(counts: DataFrame) -> DataFrame:
    """``word``, ``count``, ``below``, ``upto`` and ``total``: the place of each
    word of ``counts`` on the row, most frequent first, ties by word."""
    order = [F.desc("count"), F.col("word")]
    return with_running_sum(in_ranges(counts.select("word", "count"), order), "count", order, block="block").drop("block")


def _stretches(words: DataFrame, length: int) -> DataFrame:
    """Each word once for every stretch of the row that it touches."""
    first, last = F.expr(f"below div {length}"), F.expr(f"(upto - 1) div {length}")
    return words.select("word", "below", "upto", F.explode(F.sequence(first, last)).alias("stretch"))


def resample_words(counts: DataFrame, factor: int, seed: int = DEFAULT_SEED, stretches: int = COMMON_STRETCHES) -> DataFrame:
    """``id``, ``word``: a corpus of ``factor`` times as many words as
    ``counts`` (word, count) tells, in which each word is as likely as there.

    A position finds its word on a short stretch of the row. There are at most
    ``stretches`` words that fill a stretch, so a table of these has a bounded
    size and goes to every task; it serves most positions. Only the positions
    of rarer words are shuffled, by their place on the row, which is even.
    """
    spark = counts.sparkSession
    words = materialize(word_intervals(counts))
    length, = words.agg(F.max("total")).first()
    if not length:
        return spark.createDataFrame([], "id long, word string")
    point = F.greatest(F.ceil(F.col("u") * F.lit(float(length))), F.lit(1))
    tasks = spark.sparkContext.defaultParallelism
    drawn = with_uniform(positions(spark, factor * length, tasks), "position", "u", offset=seed).select(
        F.col("position").alias("id"), point.alias("point"))
    size = -(-length // stretches)
    here = (F.col("below") < F.col("point")) & (F.col("point") <= F.col("upto"))
    found = lambda points, table, size: points.withColumn("stretch", F.expr(f"(point - 1) div {size}")).join(
        table, "stretch").where(here).select("id", "word")
    frequent = words.where(F.col("count") >= size)
    border = frequent.agg(F.coalesce(F.max("upto"), F.lit(0))).first()[0]
    common = found(drawn.where(F.col("point") <= border), F.broadcast(_stretches(frequent, size)), size)
    if border == length:
        return common
    rare = _stretches(words.where(F.col("count") < size), RARE_STRETCH)
    return common.union(found(drawn.where(F.col("point") > border), rare, RARE_STRETCH))


def resampled_corpus_job(counts: DataFrame, out_path: str, factor: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Write a resampled corpus (see :func:`resample_words`) as text, one word
    per line, in place of earlier output. Returns its rows, which are drawn
    again when they are read instead of being stored twice.

    The text is many times the size of the real one, so its files are
    compressed with gzip, which text readers on Hadoop undo by themselves."""
    corpus = resample_words(counts, factor, seed)
    write_lines(corpus, "word", out_path, compression="gzip")
    return corpus
