"""Rankings that take more than a count: the words that set a file apart, and
solutions of a task compared over suites that each ran only some of them."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.ranking import first_per_group
from wordloom.plans.experiments import join_runs
from wordloom.plans.wordcount import word_count_per_group
from wordloom.session import materialize

#: solutions of all tasks whose effects are solved for together
MOST_SOLUTIONS = 5000


def file_keywords(lines: DataFrame, n: int = 10) -> DataFrame:
    """``path``, ``rank``, ``word``, ``count``, ``files`` and ``score`` of the
    ``n`` words that best set each file apart: those it has often and few other
    files have (count * ln(all files / files with the word)).

    A word that every file has scores 0 and is left out, so the words with the
    most files never meet in the join.
    """
    counts = materialize(word_count_per_group(lines, "path"))
    total = counts.select("path").distinct().count()
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") < total)
    scored = counts.join(files, "word").withColumn("score", F.round(F.col("count") * F.log(F.lit(float(total)) / F.col("files")), 6))
    best = first_per_group(scored.where("score > 0"), ["path"], [F.desc("score"), "word"], n)
    return best.select("path", "rank", "word", "count", "files", "score")


def rank_solutions(exp: DataFrame, runs: DataFrame) -> DataFrame:
    """``name``, ``league``, ``suites`` and ``relative_time`` of every solution
    of the palindrome and semordnilap tasks with a finished run.

    A suite may be slow for all its solutions and hold only some of them, so
    plain means would mislead. The logarithm of a solution's median time in a
    suite is taken as the sum of an effect of the suite and one of the
    solution, fitted by least squares. Solutions are comparable if suites link
    them, directly or through others: a league, named after its first member,
    in which the effects average 0. Smaller relative times are faster.

    Suites are folded into one small row per pair of solutions on the
    executors; only these reach the driver, which solves for the solutions.
    """
    solved = join_runs(exp, runs).where(F.col("name").rlike(r"^(pal|sem)\.sol[0-9]+\z") & (F.col("time") >= 1)
                                        & (F.coalesce("exit_code", F.lit(0)) == 0))
    times = solved.groupBy("suite", F.substring("name", 1, 3).alias("task"), "name").agg(F.log(F.median("time")).alias("y"))
    groups = times.groupBy("suite", "task").agg(F.collect_list(F.struct("name", "y")).alias("held"), F.avg("y").alias("mean"))
    # The fitted suite effect drops out when each suite's mean is taken off; what is left are sums over suites.
    each = groups.select("held", "mean", F.explode("held").alias("own"))
    sums = {r.name: (r.suites, r.above) for r in each.groupBy("own.name").agg(
        F.count(F.lit(1)).alias("suites"), F.sum(F.col("own.y") - F.col("mean")).alias("above")).limit(MOST_SOLUTIONS + 1).collect()}
    if len(sums) > MOST_SOLUTIONS:
        raise ValueError(f"more than {MOST_SOLUTIONS} solutions to rank")
    pairs = each.select(F.col("own.name").alias("a"), F.explode("held.name").alias("b"), (1.0 / F.size("held")).alias("share"))
    shared = pairs.groupBy("a", "b").agg(F.sum("share").alias("share")).collect()

    names = sorted(sums)
    place = {name: i for i, name in enumerate(names)}
    system, linked = np.diag([float(sums[name][0]) for name in names]), defaultdict(set)
    for r in shared:
        system[place[r.a], place[r.b]] -= r.share
        linked[r.a].add(r.b)
    rows, league_of = [], {}
    for name in names:
        if name in league_of:
            continue
        league, ahead = {name}, [name]
        while ahead:
            found = linked[ahead.pop()] - league
            league |= found
            ahead += found
        league_of |= dict.fromkeys(league, name)
        members = sorted(league)
        at = [place[m] for m in members]
        effects = np.linalg.lstsq(system[np.ix_(at, at)], np.array([sums[m][1] for m in members]), rcond=None)[0]
        rows += [(m, name, sums[m][0], float(np.exp(e))) for m, e in zip(members, effects - effects.mean())]
    return exp.sparkSession.createDataFrame(rows, "name string, league string, suites long, relative_time double")
