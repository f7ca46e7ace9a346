"""Reproducible word corpora: a random dictionary and Uniform, Binomial or
Zipf samples of it, generated in parallel.

Plan shape, per valid spec: ``range(1, N)`` → seekable draw U(seed + i) →
dictionary index → broadcast lookup of the word. Nothing is shuffled on the
large side. Binomial and Zipf indexes come from an inverse-CDF lookup: every
probability interval ``(lo, hi]`` is exploded over the fixed-width buckets
``floor(x * B)`` it touches, the (spec, bucket) table is broadcast (its size is
the dictionary size plus B, both spec parameters, and is checked before the
hint), and a draw only meets the few intervals of its own bucket.

The spec table is a handful of job-argument rows; it is read to the driver
to build one ``range`` per spec, which is how a job's parameters are read,
not data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.ranhash import with_uniform
from wordloom.operators.ordered import with_running_sum
from wordloom.session import materialize
from wordloom.sources.sinks import write_lines
from wordloom.sources.tables import read_lines

#: default seed of the word-corpus job (0xC00FFEE)
DEFAULT_SEED = 201392110
#: dictionary words are 27 positions apart: one for the length, up to 14 letters
WORD_STRIDE = 27
MAX_WORD_LETTERS = 14
#: rows per generated partition when a spec asks for few tasks
ROWS_PER_PARTITION = 4_000_000
#: largest interval-bucket table that is broadcast to every task
BROADCAST_ROWS_LIMIT = 4_000_000
#: values whose probabilities are summed in one task
SUM_BLOCK = 1 << 16

# Accepted spelling of a distribution: exact case, no spaces.
UNIFORM_PATTERN = "^Uniform\\z"
BINOMIAL_PATTERN = "^Binomial\\[(1|1\\.0|0\\.[0-9]+)\\]\\z"
ZIPF_PATTERN = "^Zipf\\[([0-9]+(\\.[0-9]+)?)\\]\\z"


def validate_specs(specs: DataFrame) -> DataFrame:
    """Add ``kind`` ('uniform', 'binomial', 'zipf'), ``param`` and ``reason``
    (null for a valid spec, otherwise why it is rejected) and ``n`` =
    tasks * tuples_per_task."""
    d = F.col("distribution")
    kind = (F.when(d.rlike(UNIFORM_PATTERN), F.lit("uniform"))
            .when(d.rlike(BINOMIAL_PATTERN), F.lit("binomial"))
            .when(d.rlike(ZIPF_PATTERN), F.lit("zipf")))
    param = (F.when(d.rlike(BINOMIAL_PATTERN), F.regexp_extract(d, BINOMIAL_PATTERN, 1))
             .when(d.rlike(ZIPF_PATTERN), F.regexp_extract(d, ZIPF_PATTERN, 1))
             .cast("double"))
    reason = (F.when(d.isNull(), F.lit("distribution is missing"))
              .when(kind.isNull(), F.concat(F.lit("unknown distribution '"), d, F.lit("'")))
              .when(F.col("tasks").isNull() | (F.col("tasks") < 1), F.lit("tasks must be at least 1"))
              .when(F.col("tuples_per_task").isNull() | (F.col("tuples_per_task") < 1),
                    F.lit("tuples_per_task must be at least 1"))
              .when(F.col("dictionary_size").isNull() | (F.col("dictionary_size") < 1),
                    F.lit("dictionary_size must be at least 1")))
    return specs.select(
        "*", kind.alias("kind"), param.alias("param"), reason.alias("reason"),
        (F.col("tasks").cast("long") * F.col("tuples_per_task")).alias("n"),
    )


def valid_specs(specs: DataFrame) -> DataFrame:
    """The specs that pass :func:`validate_specs`."""
    return validate_specs(specs).where(F.col("reason").isNull())


def rejected_specs(specs: DataFrame) -> DataFrame:
    """``(spec_id, reason)`` for every rejected spec."""
    return validate_specs(specs).where(F.col("reason").isNotNull()).select("spec_id", "reason")


@dataclass(frozen=True)
class Spec:
    """One valid generator spec, as job arguments."""
    spec_id: int
    tasks: int
    n: int
    k: int
    kind: str
    param: float | None
    output_path: str | None = None


def spec_list(specs: DataFrame, kinds: tuple[str, ...] = ("uniform", "binomial", "zipf")) -> list[Spec]:
    """Valid specs of the given kinds as driver-side arguments, by spec id."""
    rows = (valid_specs(specs).where(F.col("kind").isin(*kinds))
            .select("spec_id", "tasks", "n", "dictionary_size", "kind", "param", "output_path")
            .orderBy("spec_id").collect())
    return [Spec(r.spec_id, r.tasks, r.n, r.dictionary_size, r.kind, r.param, r.output_path)
            for r in rows]


# ---------------------------------------------------------------------------
# draws and dictionary

def positions(spark: SparkSession, n: int, tasks: int = 1) -> DataFrame:
    """``position`` = 1..n in at least ``tasks`` partitions."""
    parts = max(int(tasks), math.ceil(n / ROWS_PER_PARTITION), 1)
    return spark.range(1, n + 1, 1, parts).withColumnRenamed("id", "position")


def uniform_draws(spark: SparkSession, n: int, seed: int = DEFAULT_SEED, tasks: int = 1) -> DataFrame:
    """``(position, u)`` with u = U(seed + position), position 1..n."""
    return with_uniform(positions(spark, n, tasks), "position", "u", offset=seed)


def dictionary(spark: SparkSession, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(word_id, word)`` for word_id 0..size-1.

    Word w takes its length from U(seed + 27w) (2 to 14 letters) and letter j
    from U(seed + 27w + j). Words are not deduplicated. The same seed always
    gives the same words, and a smaller size gives a prefix.
    """
    if size <= 0:
        return spark.createDataFrame([], "word_id int, word string")
    slots = (spark.range(0, size)
             .select(F.col("id").alias("word_id"),
                     F.explode(F.sequence(F.lit(0), F.lit(MAX_WORD_LETTERS))).alias("j")))
    draws = with_uniform(slots, F.col("word_id") * WORD_STRIDE + F.col("j"), "u", offset=seed)
    parts = draws.select(
        "word_id", "j",
        F.when(F.col("j") == 0, F.floor(F.col("u") * 13) + 2).alias("len"),
        F.when(F.col("j") > 0, F.expr("chr(97 + CAST(floor(u * 26) AS INT))")).alias("ch"),
    )
    # The 15 draws of a word are consecutive rows of one task; a keyed
    # aggregation gathers them (at most 15 small values per word).
    words = parts.groupBy("word_id").agg(
        F.max("len").cast("int").alias("len"),
        F.array_sort(F.collect_list(F.when(F.col("j") > 0, F.struct("j", "ch")))).alias("letters"),
    )
    return words.select(
        F.col("word_id").cast("int").alias("word_id"),
        F.array_join(F.slice(F.transform("letters", lambda s: s["ch"]), 1, F.col("len")), "")
        .alias("word"),
    )


# ---------------------------------------------------------------------------
# samplers

def _bucket_count(k: int) -> int:
    return 1 << max(10, math.ceil(math.log2(max(k, 2))))


def _value_weights(spark: SparkSession, specs_l: list[Spec]) -> DataFrame:
    """``spec_id``, ``k``, ``v`` and ``p``: how likely the sampler of each
    Binomial or Zipf spec draws v in 0..k-1, up to a factor."""
    def rows(s: Spec) -> DataFrame:
        return spark.range(0, s.k).select(F.lit(s.spec_id).alias("spec_id"), F.lit(s.k).alias("k"), F.col("id").alias("v"))

    parts = [rows(s).withColumn("p", F.pow(F.col("v") + 1, F.lit(-float(s.param)))) for s in specs_l if s.kind == "zipf"]
    parts += [rows(s).withColumn("p", (F.col("v") == (s.k - 1 if s.param > 0 else 0)).cast("double"))
              for s in specs_l if s.kind == "binomial" and s.param in (0.0, 1.0)]
    inner = [s for s in specs_l if s.kind == "binomial" and 0.0 < s.param < 1.0]
    if inner:
        # log C(n, v) is a running sum of log((n - v + 1) / v).
        v, n = F.col("v"), F.col("k") - 1.0
        steps = _union(spark, [rows(s).withColumn("q", F.lit(s.param)) for s in inner], "").withColumn(
            "step", F.when(v == 0, F.lit(0.0)).otherwise(F.log(n - v + 1) - F.log(v)))
        log_p = F.col("upto") + v * F.log("q") + (n - v) * F.log1p(-F.col("q"))
        parts.append(_summed(steps, "step").select("spec_id", "k", "v", F.exp(log_p).alias("p")))
    return _union(spark, parts, "spec_id long, k int, v long, p double")


def _summed(values: DataFrame, value: str) -> DataFrame:
    """Running sums of ``value`` over v for each spec."""
    return with_running_sum(values.withColumn("block", F.expr(f"v div {SUM_BLOCK}")), value, ["v"], block="block", by=["spec_id"])


def _word_of(value: Column, binomial: Column) -> Column:
    """The dictionary index of a drawn value: Binomial ones are shifted by one,
    with 0 as the floor."""
    return F.when(binomial, F.greatest(value - 1, F.lit(0))).otherwise(value).cast("int")


def _is_binomial(specs_l: list[Spec]) -> Column:
    return F.col("spec_id").isin([s.spec_id for s in specs_l if s.kind == "binomial"])


def pmf_table(spark: SparkSession, specs_l: list[Spec]) -> DataFrame:
    """``(spec_id, word_id, p)``: the probability each spec's sampler gives each
    word_id in 0..k-1, the index shift and the floor at 0 included."""
    ids = lambda s, p: spark.range(0, s.k).select(F.lit(s.spec_id).alias("spec_id"), F.col("id").cast("int").alias("word_id"), F.lit(p).alias("p"))
    drawn = _summed(_value_weights(spark, specs_l), "p").select(
        "spec_id", _word_of(F.col("v"), _is_binomial(specs_l)).alias("word_id"), (F.col("p") / F.col("total")).alias("p"))
    # Every word has a row, also one that is never drawn.
    rows = [ids(s, 1.0 / s.k if s.kind == "uniform" else 0.0) for s in specs_l]
    return _union(spark, [drawn, *rows], "").groupBy("spec_id", "word_id").agg(F.sum("p").alias("p"))


def interval_buckets(spark: SparkSession, specs_l: list[Spec]) -> DataFrame:
    """``(spec_id, bucket, lo, hi, word_id)`` for Binomial and Zipf specs: draws
    u with lo < u <= hi map to word_id. Each non-empty interval stands once in
    every bucket of width 1/B it overlaps, B >= the dictionary size.

    The first interval starts below 0 and the last ends at 1, so every draw in
    [0, 1) falls in exactly one.
    """
    v, total = F.col("v"), F.col("total")
    intervals = _summed(_value_weights(spark, specs_l), "p").select(
        "spec_id", F.when(v == 0, F.lit(-1.0)).otherwise(F.col("below") / total).alias("lo"),
        F.when(v == F.col("k") - 1, F.lit(1.0)).otherwise(F.col("upto") / total).alias("hi"),
        _word_of(v, _is_binomial(specs_l)).alias("word_id")).where(F.col("lo") < F.col("hi"))
    b = F.create_map(*[F.lit(x) for s in specs_l for x in (s.spec_id, _bucket_count(s.k))])[F.col("spec_id")]
    first = F.greatest(F.floor(F.col("lo") * b), F.lit(0)).cast("int")
    last = F.least(F.floor(F.col("hi") * b), b - 1).cast("int")
    return intervals.select("spec_id", F.explode(F.sequence(first, last)).alias("bucket"), "lo", "hi", "word_id")


def sample_ids(spark: SparkSession, spec: Spec, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(spec_id, position, word_id)`` for positions 1..N of one spec."""
    return sample_ids_many(spark, [spec], seed)


def sample_ids_many(spark: SparkSession, specs_l: list[Spec],
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """``(spec_id, position, word_id)`` for every position of every spec.

    All specs share one plan: their position ranges are unioned (each range
    keeps its own partition count) and the draw is computed once over the
    union. Uniform specs map draws arithmetically; the others meet the
    broadcast interval buckets of their spec.
    """
    if not specs_l:
        return spark.createDataFrame([], "spec_id long, position long, word_id int")
    ranges = [positions(spark, s.n, s.tasks).select(
        F.lit(s.spec_id).alias("spec_id"), "position",
        F.lit(s.k).alias("__k"), F.lit(s.kind == "uniform").alias("__uniform"),
        F.lit(_bucket_count(s.k)).alias("__b")) for s in specs_l]
    draws = with_uniform(_union(spark, ranges, ""), "position", "u", offset=seed)
    out = []
    if any(s.kind == "uniform" for s in specs_l):
        wid = F.greatest(F.ceil(F.col("u") * F.col("__k")) - 1, F.lit(0)).cast("int")
        out.append(draws.where(F.col("__uniform"))
                   .select("spec_id", "position", wid.alias("word_id")))
    others = [s for s in specs_l if s.kind != "uniform"]
    if others:
        table = interval_buckets(spark, others)
        if sum(s.k + _bucket_count(s.k) for s in others) <= BROADCAST_ROWS_LIMIT:
            table = F.broadcast(table)
        keyed = draws.where(~F.col("__uniform")).withColumn(
            "bucket", F.floor(F.col("u") * F.col("__b")).cast("int"))
        joined = keyed.join(table, ["spec_id", "bucket"]).where(
            (F.col("lo") < F.col("u")) & (F.col("u") <= F.col("hi")))
        out.append(joined.select("spec_id", "position", "word_id"))
    return _union(spark, out, "")


def sample_ids_for(spark: SparkSession, specs: DataFrame, kind: str,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """Sampled ids of every valid spec of one kind, as one table."""
    return sample_ids_many(spark, spec_list(specs, (kind,)), seed)


def _union(spark: SparkSession, frames: list[DataFrame], empty_schema: str) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], empty_schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def lookup_words(ids: DataFrame, dict_df: DataFrame, dict_size: int) -> DataFrame:
    """Replace ``word_id`` by the dictionary word; the dictionary is broadcast
    when its size (a spec parameter) is below the limit."""
    d = F.broadcast(dict_df) if dict_size <= BROADCAST_ROWS_LIMIT else dict_df
    return ids.join(d, "word_id").drop("word_id")


def generate_words_for(spark: SparkSession, spec: Spec, seed: int = DEFAULT_SEED,
                       dict_df: DataFrame | None = None) -> DataFrame:
    """``(spec_id, id, word)`` for one spec."""
    d = dict_df if dict_df is not None else dictionary(spark, spec.k, seed)
    ids = sample_ids(spark, spec, seed).withColumnRenamed("position", "id")
    return lookup_words(ids, d.where(F.col("word_id") < spec.k), spec.k).select(
        "spec_id", "id", "word")


def generate_words(spark: SparkSession, specs: DataFrame, seed: int = DEFAULT_SEED,
                   kinds: tuple[str, ...] = ("uniform", "binomial", "zipf")) -> DataFrame:
    """``(spec_id, id, word)`` for every valid spec; one dictionary serves all,
    since a smaller dictionary is a prefix of a larger one."""
    specs_l = spec_list(specs, kinds)
    if not specs_l:
        return spark.createDataFrame([], "spec_id long, id long, word string")
    kmax = max(s.k for s in specs_l)
    ids = sample_ids_many(spark, specs_l, seed).withColumnRenamed("position", "id")
    return lookup_words(ids, dictionary(spark, kmax, seed), kmax).select("spec_id", "id", "word")


def distribution_check(spark: SparkSession, specs: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(spec_id, word_id, observed, expected)`` for every valid spec and
    word_id in 0..k-1: generated counts against N times the sampler's
    probability."""
    specs_l = spec_list(specs)
    if not specs_l:
        return spark.createDataFrame([], "spec_id long, word_id int, observed long, expected double")
    observed = sample_ids_many(spark, specs_l, seed).groupBy("spec_id", "word_id").agg(
        F.count(F.lit(1)).alias("observed"))
    n = F.create_map(*[F.lit(x) for s in specs_l for x in (s.spec_id, float(s.n))])[F.col("spec_id")]
    expected = pmf_table(spark, specs_l).select("spec_id", "word_id", (F.col("p") * n).alias("expected"))
    return expected.join(observed, ["spec_id", "word_id"], "left").select(
        "spec_id", "word_id",
        F.coalesce(F.col("observed"), F.lit(0)).cast("long").alias("observed"),
        "expected")


def resolve_output(root: str, output_path: str) -> str:
    """Place a spec's output path below a job output root."""
    return root.rstrip("/") + "/" + output_path.lstrip("/")


def word_generator_job(spark: SparkSession, specs: DataFrame, output_root: str,
                       seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """Validate every spec, write each valid spec's words one per line to its
    output path (below ``output_root``), replacing earlier output.

    Returns ``(words, rejected)``: the generated ``(spec_id, id, word)`` rows
    and ``(spec_id, reason)`` for each rejected spec.
    """
    rejected = rejected_specs(specs)
    specs_l = spec_list(specs)
    if not specs_l:
        return spark.createDataFrame([], "spec_id long, id long, word string"), rejected
    d = materialize(dictionary(spark, max(s.k for s in specs_l), seed))  # used for every spec
    corpora = []
    for s in specs_l:
        corpora.append(materialize(generate_words_for(spark, s, seed, d)))  # written and returned
        write_lines(corpora[-1], "word", resolve_output(output_root, s.output_path))
    return _union(spark, corpora, ""), rejected


def planned_word_counts(spark: SparkSession, specs_l: list[Spec], words: DataFrame,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """``(spec_id, word, planned)``: how often each word of the dictionary
    ``words`` is drawn for each spec, told from the draws alone."""
    drawn = sample_ids_many(spark, specs_l, seed).groupBy("spec_id", "word_id").agg(F.count(F.lit(1)).alias("n"))
    return drawn.join(words, "word_id").groupBy("spec_id", "word").agg(F.sum("n").alias("planned"))


def written_word_counts(spark: SparkSession, specs_l: list[Spec], output_root: str) -> DataFrame:
    """``(spec_id, word, written)``: word counts of the specs' corpora as stored."""
    from wordloom.plans.wordcount import word_count

    return _union(spark, [
        word_count(read_lines(spark, resolve_output(output_root, s.output_path))).select(
            F.lit(s.spec_id).alias("spec_id"), "word", F.col("count").alias("written")) for s in specs_l], "")


def compare_word_counts(planned: DataFrame, written: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compare stored corpora with their plan. Returns a summary per spec and
    the words whose counts differ, with both counts."""
    both = materialize(planned.join(written, ["spec_id", "word"], "full").na.fill(0, ["planned", "written"]))
    differ = F.col("planned") != F.col("written")
    summary = both.groupBy("spec_id").agg(
        F.sum("planned").alias("planned_words"), F.sum("written").alias("written_words"),
        F.count_if(F.col("written") > 0).alias("distinct_words"), F.count_if(differ).alias("differing_words"))
    return summary, both.where(differ)


def check_written_corpora(spark: SparkSession, specs: DataFrame, output_root: str,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Write every valid spec's corpus, count the words of the stored text and
    compare them with the planned counts; differing words are listed in
    ``_differences`` below ``output_root``. Returns one row per valid spec."""
    specs_l = spec_list(specs)
    if not specs_l:
        return spark.createDataFrame([], "spec_id long, planned_words long, written_words long, "
                                         "distinct_words long, differing_words long")
    d = materialize(dictionary(spark, max(s.k for s in specs_l), seed))
    for s in specs_l:
        write_lines(generate_words_for(spark, s, seed, d), "word", resolve_output(output_root, s.output_path))
    summary, differing = compare_word_counts(
        planned_word_counts(spark, specs_l, d, seed), written_word_counts(spark, specs_l, output_root))
    differing.write.mode("overwrite").json(f"{output_root}/_differences")
    return summary


def scaleout_generate_and_count(spark: SparkSession, specs: DataFrame, output_root: str,
                                seed: int = DEFAULT_SEED) -> DataFrame:
    """For each valid Uniform spec: write its corpus as text, count the words
    of the written corpus, and write ``word,count`` lines next to it.

    Returns ``(spec_id, word, count)`` as counted from the written corpora.
    """
    from wordloom.plans.wordcount import word_count
    from wordloom.sources.sinks import csv_pair_line, read_csv_pairs

    specs_l = spec_list(specs, ("uniform",))
    if not specs_l:
        return spark.createDataFrame([], "spec_id long, word string, count long")
    d = materialize(dictionary(spark, max(s.k for s in specs_l), seed))  # used for every spec
    frames = []
    for s in specs_l:
        corpus_path = resolve_output(output_root, s.output_path)
        write_lines(generate_words_for(spark, s, seed, d), "word", corpus_path)
        counts = word_count(read_lines(spark, corpus_path), keep_empty=False)
        counts_path = corpus_path.rstrip("/") + "-counts"
        write_lines(counts, csv_pair_line("word", "count"), counts_path)
        frames.append(read_csv_pairs(spark, counts_path).select(
            F.lit(s.spec_id).alias("spec_id"), "word", "count"))
    return _union(spark, frames, "spec_id long, word string, count long")
