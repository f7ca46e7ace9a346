"""Quality scores from a document's text and from the site it stands on.

A logistic regression over simple properties of the text gives each document
its own evidence. Documents of one host, and of one section of it, are alike,
so their mean score is a prior for the next one. Hosts with few documents say
little: their mean is drawn towards the overall mean, and a section's towards
its host's, as far as the spread between groups suggests (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.session import materialize

LETTER, DIGIT, SPACE, MARK = range(4)
KINDS = np.array([LETTER if b >= 128 or chr(b).isalpha() else DIGIT if chr(b).isdigit() else SPACE if chr(b).isspace() else MARK
                  for b in range(256)], dtype="u1")
FEATURES = 9


def text_features(text: str | None) -> np.ndarray:
    """Properties of a whole text that tell prose from lists and leftovers."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype="u1")
    if not len(raw):
        return np.zeros(FEATURES)
    kinds = KINDS[raw]
    letters, digits, spaces, marks = np.bincount(kinds, minlength=4) / len(raw)
    turns = np.count_nonzero(np.diff(kinds)) / len(raw)
    alone = np.count_nonzero((kinds[1:-1] == MARK) & (kinds[:-2] == SPACE) & (kinds[2:] == SPACE)) / len(raw)
    short = np.diff(np.flatnonzero(kinds == SPACE))
    lines = text.split("\n")
    return np.array([1.0, np.log1p(len(raw)) / 10, digits, spaces, marks, turns, 10 * alone,
                     np.mean(short <= 4) if len(short) else 0.0, 1 - len(set(lines)) / len(lines)])


def fit_logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Weights and the scale of each feature, by Newton steps."""
    scale = np.maximum(rows.std(axis=0), 1e-6)
    scale[0] = 1
    rows, weights = rows / scale, np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - p) - ridge * weights
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(weights)), slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights, scale


def logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def score_documents(df: DataFrame, labels: DataFrame, row_id: str, text: str, host: str, section: str, label: str,
                    *, sample: int = 20_000) -> DataFrame:
    """``id``, ``text_score`` (from the text alone), ``host_score`` and
    ``section_score`` (means of the other documents there, drawn towards the
    level above), ``quality`` (all evidence together, 0 to 1) and ``keep``
    (``quality`` of one half or more) for every row of ``df``.

    ``labels`` holds ``row_id`` and ``label`` (1 good, 0 bad, null ignored).
    The text model learns from at most ``sample`` labelled rows, those whose
    ids have the smallest hashes; without any, every text scores one half.
    Null texts count as empty, and null hosts or sections are groups of their
    own. Rows that repeat an id are scored each. An empty table gives an empty
    result.
    """
    rows = df.select(F.col(row_id).alias("id"), F.col(host).alias("host"), F.col(section).alias("section"), F.col(text).alias("body"))
    known = labels.where(F.col(label).isNotNull()).select(F.col(row_id).alias("id"), F.col(label).cast("double").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id", "label").limit(sample)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"label": b["label"], "features": [text_features(t) for t in b["body"]]})

    seen = rows.select("id", "body").join(F.broadcast(chosen), "id").select("label", "body").mapInPandas(
        features, "label double, features array<double>").toPandas()
    if len(seen):
        weights, scale = fit_logistic(np.stack(seen["features"]), seen["label"].to_numpy())
    else:
        weights, scale = np.zeros(FEATURES), np.ones(FEATURES)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            values = np.array([text_features(t) for t in b["body"]]).reshape(len(b), FEATURES) / scale
            p = 1 / (1 + np.exp(-np.clip(values @ weights, -8, 8)))
            yield b[["id", "host", "section"]].assign(p=p)

    kinds = [f"{name} {rows.schema[name].dataType.simpleString()}" for name in ("id", "host", "section")]
    scored = materialize(rows.mapInPandas(score, ", ".join([*kinds, "p double"])))
    sections = scored.groupBy("host", "section").agg(F.sum("p").alias("section_sum"), F.sum(F.col("p") * F.col("p")).alias("section_squares"),
                                                    F.count(F.lit(1)).alias("section_n"))
    hosts = sections.groupBy("host").agg(F.sum("section_sum").alias("host_sum"), F.sum("section_squares").alias("host_squares"),
                                         F.sum("section_n").alias("host_n"))
    overall = hosts.agg(F.sum("host_sum").alias("s"), F.sum("host_n").alias("n")).first()
    mean = min(max((overall.s or 0) / max(overall.n or 0, 1), 1e-3), 1 - 1e-3)
    host_weight = prior_weight(hosts, "host", F.lit(mean))
    both = materialize(sections.alias("s").join(hosts.alias("h"), F.col("s.host").eqNullSafe(F.col("h.host"))).select("s.*", "host_sum", "host_n"))
    section_weight = prior_weight(both, "section", F.col("host_sum") / F.col("host_n"))

    # A document doesn't count in its own prior.
    near = lambda total, n, prior, weight: (F.col(total) - F.col("p") + weight * prior) / (F.col(n) - 1 + weight)
    joined = scored.alias("d").join(both.alias("g"), F.col("d.host").eqNullSafe(F.col("g.host")) & F.col("d.section").eqNullSafe(F.col("g.section")))
    joined = joined.withColumn("host_score", near("host_sum", "host_n", F.lit(mean), host_weight))
    joined = joined.withColumn("section_score", near("section_sum", "section_n", F.col("host_score"), section_weight))
    inner = lambda c: F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), c))
    odds = logit(F.col("p")) + logit(inner(F.col("section_score"))) - logit(F.lit(mean))
    joined = joined.withColumn("quality", 1 / (1 + F.exp(-odds)))
    return joined.select(F.col("id").alias(row_id), F.col("p").alias("text_score"), "host_score", "section_score", "quality",
                         (F.col("quality") >= 0.5).alias("keep"))


def prior_weight(groups: DataFrame, level: str, centre: Column) -> float:
    """How many documents the level above counts for: the variance of scores
    within groups over that of the groups' true means around ``centre``.

    Both come from sums over the groups (``<level>_sum``, ``_squares``, ``_n``).
    The means spread by chance as well, by the variance within a group over its
    size, which is taken off.
    """
    total, squares, n = (F.col(f"{level}_{part}") for part in ("sum", "squares", "n"))
    found = groups.agg(F.sum(squares - total * total / n).alias("inside"), F.sum(n * F.pow(total / n - centre, 2)).alias("spread"),
                       F.sum(n).alias("n"), F.count(F.lit(1)).alias("groups")).first()
    if not found.n or found.n == found.groups:
        return 1.0
    inside = max(found.inside, 0.0) / (found.n - found.groups)
    real = (found.spread - found.groups * inside) / found.n
    return float(min(1e6, max(0.01, inside / real))) if real > 0 else 1e6
