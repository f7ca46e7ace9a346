"""Named queries over a folder of input tables.

Each function takes a session and the folder holding the tables
(``<root>/<table>.parquet``) and returns the answer as a DataFrame; jobs that
also write files put them below the session's checkpoint folder
(:func:`wordloom.session.output_dir`). The functions only wire tables to the
operators in :mod:`wordloom.plans`; all work happens there, on the executors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.plans import estimates as est
from wordloom.plans import experiments as ex
from wordloom.plans import generator as gen
from wordloom.plans import load_states
from wordloom.plans import monitoring as mon
from wordloom.plans import palindromes as pal
from wordloom.plans import passages, rankings
from wordloom.plans import results_store as store
from wordloom.plans import semordnilaps as sem
from wordloom.plans import wordcount as wc
from wordloom.plans.resampling import resampled_corpus_job
from wordloom.operators.ranking import rows_at_max
from wordloom.session import materialize, output_dir
from wordloom.sources.sinks import print_lines
from wordloom.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _prose(spark, root):
    return _t(spark, root, "prose_lines")


def _sentences(spark, root):
    return _t(spark, root, "palindrome_lines")


def _numbers(spark, root):
    return _t(spark, root, "number_lines")


def _results(spark, root):
    return (_t(spark, root, "experiment"), _t(spark, root, "experiment_run"),
            _t(spark, root, "experiment_event"))


def _chosen(spark, root, suite, name, run):
    """The results tables, cut to the runs of a suite, experiment or number."""
    exp, runs, events = _results(spark, root)
    for column, value in (("suite", suite), ("name", name)):
        exp = exp if value is None else exp.where(F.col(column) == value)
    return exp, runs if run is None else runs.where(F.col("run") == run), events


# ---------------------------------------------------------------------------
# word count

def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Every token's count, written as ``word,count`` lines and read back."""
    return wc.word_count_job(spark, _prose(spark, root), output_dir(spark, "word_count_csv", root))


def word_count_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Every token's count, written as ``(word,count)`` lines and read back."""
    return wc.word_count_text_job(spark, _prose(spark, root), output_dir(spark, "word_count_text", root))


def word_count_no_empty(spark: SparkSession, root: str) -> DataFrame:
    """Word frequencies with empty tokens dropped."""
    return wc.word_count(_prose(spark, root), keep_empty=False)


def word_count_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Word frequencies within each source file."""
    return wc.word_count_per_group(_prose(spark, root), "path")


def top_words(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequent words with their rank; ties at the cut kept."""
    return wc.top_words(_prose(spark, root), 20)


def word_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row: tokens, distinct words, smallest and largest count."""
    return wc.word_totals(_prose(spark, root))


def frequent_tokens(spark: SparkSession, root: str, min_count: int = 100) -> DataFrame:
    """Words seen at least ``min_count`` times."""
    return wc.frequent_words(_prose(spark, root), min_count)


def distinct_token_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct non-empty words."""
    return wc.distinct_word_count(_prose(spark, root))


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every token occurrence with its line id and 1-based position."""
    return wc.tokenize_lines(_prose(spark, root))


def shared_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Words that occur in both the prose and the sentence corpus."""
    return wc.shared_vocabulary(_prose(spark, root), _sentences(spark, root))


def word_associations(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of words that often share a line, and by how much more than chance."""
    return wc.word_associations(_prose(spark, root))


def file_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that best set each prose file apart from the others."""
    return rankings.file_keywords(_prose(spark, root))


def palindromic_passages(spark: SparkSession, root: str) -> DataFrame:
    """The longest palindromes hidden in the running text of each prose file."""
    return passages.palindromic_passages(_prose(spark, root))


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct words."""
    return est.approx_distinct_words(_prose(spark, root))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Frequent words from a bounded-memory frequent-items sketch."""
    return est.approx_top_words(_prose(spark, root), 20)


def sampled_word_count(spark: SparkSession, root: str, fraction: float = 0.1,
                       seed: int = 42) -> DataFrame:
    """Word counts scaled up from a seeded Bernoulli sample of lines."""
    return est.sampled_word_count(_prose(spark, root), fraction, seed)


def zipf_exponent_fit(spark: SparkSession, root: str) -> DataFrame:
    """Maximum-likelihood Zipf exponent of the word frequencies."""
    return est.zipf_exponent_fit(spark, _prose(spark, root))


def combined_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All lines of the three text corpora, tagged by source (bag union)."""
    cols = ["line_id", "path", "line_no", "line"]
    parts = [(_prose(spark, root), "prose"), (_sentences(spark, root), "palindrome"),
             (_numbers(spark, root), "number")]
    frames = [df.select(F.lit(tag).alias("source"), *cols) for df, tag in parts]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


# ---------------------------------------------------------------------------
# palindromes

def _longest(spark, root, **opts) -> DataFrame:
    return pal.longest_palindromes(_sentences(spark, root), keep=("line_id", "line"), **opts)


def longest_palindrome_job(spark: SparkSession, root: str) -> DataFrame:
    """Longest palindromic lines; prints one message for each."""
    top = _longest(spark, root)
    print_lines(top, pal.palindrome_message())
    return top


def palindromic_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every sentence line that is a palindrome once spaces are removed."""
    return pal.palindromes(_sentences(spark, root), keep=("line_id", "line"))


def longest_palindromes_raw(spark: SparkSession, root: str) -> DataFrame:
    """Longest palindromes measured by the whole line, spaces included."""
    return _longest(spark, root, measure="raw")


def longest_palindromes_folded(spark: SparkSession, root: str) -> DataFrame:
    """Longest palindromes when case is ignored."""
    return _longest(spark, root, fold_case=True)


def longest_palindromes_alnum(spark: SparkSession, root: str) -> DataFrame:
    """Longest palindromes over lower-cased ASCII letters and digits only."""
    return _longest(spark, root, ignore="non_alnum", fold_case=True)


def longest_palindromes_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Longest palindromes when every whitespace character is ignored."""
    return _longest(spark, root, ignore="whitespace")


def longest_palindromes_edge_punct(spark: SparkSession, root: str) -> DataFrame:
    """Longest palindromes ignoring case, spaces and punctuation at both ends."""
    return _longest(spark, root, ignore="edge_punct", fold_case=True)


def longest_palindromes_no_space(spark: SparkSession, root: str) -> DataFrame:
    """Longest palindromes by alphanumeric key, measured without spaces."""
    return pal.longest_no_space(_sentences(spark, root))


def longest_palindromes_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Longest palindromes, each distinct line text once."""
    return pal.longest_palindromes(_sentences(spark, root), distinct=True)


def longest_palindrome_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Each file's longest palindromic lines, ties kept."""
    return pal.longest_per_group(_sentences(spark, root), "path").select(
        "path", "line_id", "line", "length")


def longest_palindrome_list(spark: SparkSession, root: str) -> DataFrame:
    """The greatest length with all tied lines as one sorted list."""
    return pal.longest_palindrome_list(_sentences(spark, root))


def longest_line_arg_max(spark: SparkSession, root: str) -> DataFrame:
    """One longest palindromic line, ties broken by the smallest id."""
    return pal.longest_arg_max(_sentences(spark, root))


def palindrome_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per line: the key length if a palindrome, else 0."""
    return pal.palindrome_scores(_sentences(spark, root))


def line_features(spark: SparkSession, root: str) -> DataFrame:
    """Per line: space-free key, its length and the palindrome flag."""
    return pal.line_features(_sentences(spark, root))


def palindrome_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Number of palindromic lines of each length."""
    return pal.length_histogram(_sentences(spark, root))


def distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sentence lines with their number of occurrences."""
    return pal.distinct_lines(_sentences(spark, root))


def longest_lines(spark: SparkSession, root: str) -> DataFrame:
    """Prose lines of the greatest length in code points, ties kept."""
    lines = _prose(spark, root).where(F.col("line").isNotNull()).select(
        "line_id", F.char_length("line").alias("length"))
    return rows_at_max(lines, "length")


def report_lines(spark: SparkSession, root: str) -> DataFrame:
    """The printable messages of the palindrome and semordnilap answers."""
    top = _longest(spark, root).select(
        F.lit("palindrome").alias("kind"), "line_id", pal.palindrome_message().alias("message"))
    n = sem.count_semordnilaps(_numbers(spark, root)).select(
        F.lit("semordnilap").alias("kind"), F.lit(None).cast("long").alias("line_id"),
        sem.semordnilap_message().alias("message"))
    return top.unionByName(n)


# ---------------------------------------------------------------------------
# semordnilaps

def odd_semordnilap_job(spark: SparkSession, root: str) -> DataFrame:
    """The count; also prints it as a message."""
    n = sem.count_semordnilaps(_numbers(spark, root))
    print_lines(n, sem.semordnilap_message())
    return n


def odd_semordnilaps(spark: SparkSession, root: str) -> DataFrame:
    """Distinct odd tokens whose reversal is also an odd token."""
    return sem.semordnilaps(_numbers(spark, root))


def odd_semordnilaps_numeric(spark: SparkSession, root: str) -> DataFrame:
    """The semordnilap count with tokens compared by numeric value."""
    return sem.count_semordnilaps(_numbers(spark, root), numeric=True)


def reversal_classes(spark: SparkSession, root: str) -> DataFrame:
    """Token/reversal classes with their member and occurrence counts."""
    return sem.reversal_classes(_numbers(spark, root))


def reversal_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying tokens with the occurrence pairs a join on reversal yields."""
    return sem.semordnilap_pairs(_numbers(spark, root))


def tokens_with_reversal(spark: SparkSession, root: str) -> DataFrame:
    """Every occurrence of a qualifying odd token."""
    return sem.tokens_with_reversal(_numbers(spark, root))


def token_reversals(spark: SparkSession, root: str) -> DataFrame:
    """Each digit token occurrence and its reversal, as two rows."""
    return sem.token_reversals(_numbers(spark, root))


def odd_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Distinct digit tokens with odd first and last digits, with counts."""
    return sem.odd_ended_tokens(_numbers(spark, root))


def numeric_reversals(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct digit token as a number and its numeric reversal."""
    return sem.numeric_reversals(_numbers(spark, root))


def semordnilap_count_per_file(spark: SparkSession, root: str) -> DataFrame:
    """The semordnilap count computed within each file."""
    return sem.count_semordnilaps_per_group(_numbers(spark, root), "path")


def approx_distinct_odd_tokens(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of the distinct odd tokens."""
    return est.approx_distinct_odd_tokens(_numbers(spark, root))


# ---------------------------------------------------------------------------
# corpus generation

def _specs(spark, root):
    return _t(spark, root, "generator_specs")


def uniform_draws(spark: SparkSession, root: str, seed: int = gen.DEFAULT_SEED) -> DataFrame:
    """Draws for positions 1..n, n the largest corpus size of a valid spec."""
    specs = gen.spec_list(_specs(spark, root))
    if not specs:
        return spark.createDataFrame([], "position long, u double")
    big = max(specs, key=lambda s: s.n)
    return gen.uniform_draws(spark, big.n, seed, big.tasks)


def random_dictionary(spark: SparkSession, root: str, seed: int = gen.DEFAULT_SEED) -> DataFrame:
    """The dictionary of the largest valid spec (smaller ones are prefixes)."""
    specs = gen.spec_list(_specs(spark, root))
    if not specs:
        return spark.createDataFrame([], "word_id int, word string")
    return gen.dictionary(spark, max(s.k for s in specs), seed)


def sample_uniform_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary indexes drawn for every position of every valid Uniform spec."""
    return gen.sample_ids_for(spark, _specs(spark, root), "uniform")


def sample_binomial_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary indexes drawn for every position of every valid Binomial spec."""
    return gen.sample_ids_for(spark, _specs(spark, root), "binomial")


def sample_zipf_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary indexes drawn for every position of every valid Zipf spec."""
    return gen.sample_ids_for(spark, _specs(spark, root), "zipf")


def generate_words(spark: SparkSession, root: str) -> DataFrame:
    """The generated word corpus of every valid spec."""
    return gen.generate_words(spark, _specs(spark, root))


def word_generator_job(spark: SparkSession, root: str) -> DataFrame:
    """Generated words of every valid spec, written one per line below the
    job folder; rejected specs are written with their reason."""
    out = output_dir(spark, "word_generator", root)
    words, rejected = gen.word_generator_job(spark, _specs(spark, root), out)
    rejected.write.mode("overwrite").json(os.path.join(out, "_rejected"))
    return words


def scaleout_generate_and_count(spark: SparkSession, root: str) -> DataFrame:
    """Generate each Uniform spec's corpus, write it, then count its words."""
    return gen.scaleout_generate_and_count(spark, _specs(spark, root),
                                           output_dir(spark, "scaleout", root))


def generated_corpus_word_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Write each valid spec's corpus and compare the word counts of the stored
    text with those that its draws foretell."""
    return gen.check_written_corpora(spark, _specs(spark, root), output_dir(spark, "checked_corpora", root))


def prose_like_corpus_job(spark: SparkSession, root: str, factor: int = 10, seed: int = gen.DEFAULT_SEED) -> DataFrame:
    """A corpus ``factor`` times the size of the prose corpus with the same word
    frequencies, written as text, one word per line."""
    return resampled_corpus_job(word_count_no_empty(spark, root), output_dir(spark, "prose_like_corpus", root), factor, seed)


def generated_distribution_check(spark: SparkSession, root: str) -> DataFrame:
    """Observed index counts against the counts each sampler predicts."""
    return gen.distribution_check(spark, _specs(spark, root))


# ---------------------------------------------------------------------------
# experiment results

def runtime_report(spark: SparkSession, root: str) -> DataFrame:
    """Runtime summary per experiment; prints one table for each suite."""
    exp, runs, _ = _results(spark, root)
    summary = ex.runtime_summary(exp, runs)
    print_lines(ex.format_report(summary), F.col("line"))
    return summary


def runtime_stats_report(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median, extremes and count of runtimes per experiment, in seconds."""
    exp, runs, _ = _results(spark, root)
    return ex.runtime_stats(exp, runs)


def run_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every run with its experiment, suite, runtime and run number."""
    exp, runs, _ = _results(spark, root)
    return ex.run_listing(exp, runs)


def select_runs(spark: SparkSession, root: str, suite: str = "wordcount.scaleout.main",
                name: str = "wc.flink.top160", run: int = 1) -> DataFrame:
    """Runs matching a suite, experiment name and run number."""
    exp, runs, _ = _results(spark, root)
    return ex.select_runs(exp, runs, suite, name, run)


def slowest_runs(spark: SparkSession, root: str) -> DataFrame:
    """The ten slowest runs, ties at the cut kept."""
    exp, runs, _ = _results(spark, root)
    return ex.slowest_runs(exp, runs, 10)


def run_dedup_latest(spark: SparkSession, root: str) -> DataFrame:
    """Runs merged on (experiment_id, run), upserted into a versioned table."""
    return store.upsert_runs(spark, _t(spark, root, "experiment_run"),
                             output_dir(spark, "runs_table", root))


def results_import(spark: SparkSession, root: str) -> DataFrame:
    """Import the results tables with checked schemas; samples stored by metric."""
    return store.import_results(spark, root, output_dir(spark, "results_store", root))


def runtime_warmup_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares runtime trend over run numbers per experiment."""
    exp, runs, _ = _results(spark, root)
    return ex.warmup_trend(exp, runs)


def approx_runtime_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile runtimes per experiment."""
    exp, runs, _ = _results(spark, root)
    return ex.runtime_quantiles(exp, runs)


def run_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose runtime or use of CPU, disk and network is unlike the other
    runs of their experiment, and those that failed or never finished."""
    exp, runs, events = _results(spark, root)
    used = mon.run_resource_summary(exp, runs, events).select(
        "run_id", *[m for m in ex.MEASURES if m != "time"])
    return ex.run_anomalies(ex.join_runs(exp, runs).join(used, "run_id", "left"))


def results_store_audit(spark: SparkSession, root: str) -> DataFrame:
    """Experiments, runs and samples that would distort the reports or drop out."""
    return store.audit_results(*_results(spark, root))


def results_store_repair(spark: SparkSession, root: str) -> DataFrame:
    """Runs of a repaired results store: one entry per experiment and run, no
    orphans and no repeated samples, with all that left set aside."""
    return store.repair_results(*_results(spark, root), output_dir(spark, "repaired_store", root))


def solution_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Speed of the palindrome and semordnilap solutions, compared fairly over
    suites that each ran only some of them."""
    exp, runs, _ = _results(spark, root)
    return rankings.rank_solutions(exp, runs)


# ---------------------------------------------------------------------------
# monitor samples

def join_runs_events(spark: SparkSession, root: str) -> DataFrame:
    """Every monitor sample of a known run with suite, experiment and run."""
    return mon.join_runs_events(*_results(spark, root))


def metric_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last user-CPU sample instant of every run."""
    return mon.metric_bounds(*_results(spark, root))


def align_metrics(spark: SparkSession, root: str, a: str = mon.MEM_USED,
                  b: str = mon.MEM_FREE) -> DataFrame:
    """Memory used/free samples paired on run, host and instant."""
    return mon.align_metrics(*_results(spark, root), a, b).select(
        "run_id", "host", "time", "elapsed_s", "a", "b")


def cpu_profile_export(spark: SparkSession, root: str, suite: str | None = None, name: str | None = None,
                       run: int | None = None) -> DataFrame:
    """CPU fractions per run, host and instant; exports one sorted file per run
    of the given suite, experiment name and run number (default: all)."""
    prof = materialize(mon.cpu_profile(*_chosen(spark, root, suite, name, run)))
    mon.export_profile(prof, mon.CPU_LINE, output_dir(spark, "cpu_profile", root))
    return prof


def disk_profile_export(spark: SparkSession, root: str, suite: str | None = None, name: str | None = None,
                       run: int | None = None) -> DataFrame:
    """Disk rates per run, host and instant; exports one sorted file per run
    of the given suite, experiment name and run number (default: all)."""
    prof = materialize(mon.disk_profile(*_chosen(spark, root, suite, name, run)))
    mon.export_profile(prof, mon.DISK_LINE, output_dir(spark, "disk_profile", root))
    return prof


def network_profile_export(spark: SparkSession, root: str, suite: str | None = None, name: str | None = None,
                       run: int | None = None) -> DataFrame:
    """Network kB per run, host and instant; exports one sorted file per run
    of the given suite, experiment name and run number (default: all)."""
    prof = materialize(mon.network_profile(*_chosen(spark, root, suite, name, run)))
    mon.export_profile(prof, mon.NETWORK_LINE, output_dir(spark, "network_profile", root))
    return prof


def selected_run_plot_job(spark: SparkSession, root: str, suite: str = "wordcount.scaleout.main",
                          name: str = "wc.flink.top160", run: int = 1) -> DataFrame:
    """The CPU, disk and network series of one chosen run, with a data file for
    each plot and the values of its axes."""
    return mon.plot_run(*_chosen(spark, root, suite, name, run), output_dir(spark, "run_plots", root))


def profile_extents(spark: SparkSession, root: str) -> DataFrame:
    """Per run: host list, time span and peak total CPU."""
    return mon.profile_extents(mon.cpu_profile(*_results(spark, root)), "total")


def run_hosts_list(spark: SparkSession, root: str) -> DataFrame:
    """Sorted list of monitored hosts per run."""
    return mon.run_hosts(_t(spark, root, "experiment_event"))


def run_resource_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per run: runtime, hosts, samples, CPU, disk and network."""
    return mon.run_resource_summary(*_results(spark, root))


def host_cpu_stragglers(spark: SparkSession, root: str) -> DataFrame:
    """The host(s) with the highest mean total CPU in each run."""
    return mon.host_stragglers(*_results(spark, root))


def event_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Monitor samples with exact repeats removed."""
    return mon.dedup_events(_t(spark, root, "experiment_event"))


def event_quality_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Samples classified ok / repeat / null_value / unknown_run and stored
    as two tables, the clean samples and the quarantined ones."""
    return mon.quarantine_job(_t(spark, root, "experiment_run"),
                              _t(spark, root, "experiment_event"),
                              output_dir(spark, "event_quality", root))


def cpu_minute_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Mean user and system CPU and sample count per run, host and minute."""
    return mon.cpu_minute_rollup(_t(spark, root, "experiment_event"))


def approx_cpu_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of user CPU per host."""
    return mon.cpu_quantiles(_t(spark, root, "experiment_event"))


def cpu_state_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Host samples clustered by k-means into idle, CPU-bound and IO-bound states."""
    return load_states.cluster_load_states(_t(spark, root, "experiment_event"))


def run_load_state_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each host's samples per k-means load state, per run."""
    return load_states.load_state_share(
        load_states.cluster_load_states(_t(spark, root, "experiment_event")))


def run_resource_totals(spark: SparkSession, root: str) -> DataFrame:
    """CPU seconds and bytes that each run used in all, over all its hosts."""
    return mon.run_resource_totals(*_results(spark, root))


def cluster_load_profile(spark: SparkSession, root: str) -> DataFrame:
    """CPU, disk and network of all hosts of a run together, in steps of ten
    seconds; exports one series per run."""
    load = materialize(mon.cluster_load(*_results(spark, root)))
    mon.export_cluster_load(load, output_dir(spark, "cluster_load", root))
    return load


# ---------------------------------------------------------------------------
# scale-out experiments of two engines

def _scaleout(spark, root):
    return _t(spark, root, "scaleout_experiment"), _t(spark, root, "scaleout_run")


def engine_runtime_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Median runtimes of both engines per suite and cluster size."""
    return ex.compare_engines(*_scaleout(spark, root))


def engine_scaling_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """How well each engine holds its runtime as cluster and data grow."""
    return ex.scaling_efficiency(*_scaleout(spark, root))


def runtime_scaling_regression(spark: SparkSession, root: str) -> DataFrame:
    """Runtimes predicted for every engine and cluster size of each suite."""
    return ex.predict_runtimes(*_scaleout(spark, root))
