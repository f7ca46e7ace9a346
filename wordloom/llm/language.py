"""Language identification with a string kernel.

Two texts are alike in so far as they share short byte sequences: the blended
spectrum kernel counts the sequences of 1 to 3 bytes present in both,
normalised by how many each text has. A ridge regression per language, one
against the rest, learns from the kernel values between labelled texts and a
few landmark texts (the Nystroem approximation), so scoring a batch of texts
is two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.operators.ranking import first_per_group
UNKNOWN = "und"
ORDERS = (1, 2, 3)
CODES = 256 + 256**2 + 256**3
BATCH = 256  # texts scored together


def sequences(text: str) -> Iterator[np.ndarray]:
    """Codes of all byte sequences of ``text``, A-Z lower-cased, by length."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), dtype="u1").astype("i4")
    code, base = raw, 0
    for n in ORDERS:
        if n > 1:
            code = (code[:-1] << 8) | raw[n - 1 :]
        yield code + base
        base += 256**n


@dataclass(frozen=True)
class LanguageModel:
    """``landmarks`` (landmark x sequence, 1 if present, scaled to length 1)
    over the sequences ``codes``, and ``weights`` (landmark x language)."""

    languages: list[str]
    codes: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def lookup(self) -> np.ndarray:
        """Column of each sequence code; one more column takes the others."""
        table = np.full(CODES, len(self.codes), dtype="i4")
        table[self.codes] = np.arange(len(self.codes), dtype="i4")
        return table

    def present(self, texts: list[str], table: np.ndarray) -> np.ndarray:
        """Text x sequence matrix of presence, scaled to length 1."""
        seen = np.zeros((len(texts), len(self.codes) + 1), dtype="f4")
        for row, text in zip(seen, texts):
            for codes in sequences(text):
                row[table[codes]] = 1
        return scaled(seen[:, :-1])

    def scores(self, texts: list[str], table: np.ndarray) -> np.ndarray:
        kernel = self.present(texts, table) @ self.landmarks.T
        return kernel @ self.weights


def scaled(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def learn(df: DataFrame, row_id: str, text: str, language: str, *, per_language: int = 400, landmarks: int = 50,
          ridge: float = 1e-3) -> LanguageModel:
    """Learn from the rows of ``df`` with a text and a language.

    The fit uses at most ``per_language`` rows of each language, those whose
    ids have the smallest hashes; ``landmarks`` of them are landmarks. Without
    labelled rows the model knows no language.
    """
    rows = df.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    ids = rows.select(F.col(row_id).alias("id"), F.col(language).alias("label"))
    # Hashes are even, so the smallest ones of a large language lie below a limit that its size tells: few rows are ranked.
    place = F.xxhash64("id") / F.lit(2.0**64) + 0.5
    sizes = F.broadcast(ids.groupBy("label").count())  # one row per language
    small = ids.join(sizes, "label").where(place * F.col("count") <= 4 * per_language).drop("count")
    chosen = first_per_group(small, ["label"], [F.xxhash64("id"), F.col("id")], per_language)
    texts = rows.select(F.col(row_id).alias("id"), F.col(text).alias("body"), F.col(language).alias("label"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            codes = [np.unique(np.concatenate(list(sequences(t)))).astype("<i4").tobytes() for t in b["body"]]
            yield pd.DataFrame({"label": b["label"], "rank": b["rank"], "codes": codes})

    # The chosen ids are few: per_language for each language.
    sample = texts.join(F.broadcast(chosen), ["id", "label"]).select("body", "label", "rank").mapInPandas(
        run, "label string, rank int, codes binary").toPandas().sort_values(["label", "rank"], ignore_index=True)
    languages = sorted(sample["label"].unique())
    found = [np.frombuffer(c, dtype="<i4") for c in sample["codes"]]
    marks = np.flatnonzero(sample["rank"] <= landmarks)
    known = np.unique(np.concatenate([found[i] for i in marks])) if languages else np.zeros(0, "i4")
    rows = np.zeros((len(found), len(known)), dtype="f4")
    for row, codes in zip(rows, found):
        row[np.searchsorted(known, codes[np.isin(codes, known)])] = 1
    rows = scaled(rows)
    kernel = (rows @ rows[marks].T).astype("f8")
    target = (sample["label"].to_numpy()[:, None] == np.array(languages, dtype=object)[None, :]).astype("f8")
    normal = kernel.T @ kernel + ridge * len(rows) * kernel[marks] + 1e-9 * np.eye(len(marks))
    weights = np.linalg.solve(normal, kernel.T @ target) if languages else np.zeros((0, 0))
    return LanguageModel(languages, known, rows[marks], weights.astype("f4"))


def identified(text: Column | str, model: LanguageModel) -> Column:
    """A struct of ``language`` and ``score`` (0 to 1) for the column ``text``.
    The language is ``und``, with score 0, if the text is null or has no
    letter, or if the model knows no language. Equal scores go to the language
    that sorts first."""

    @F.pandas_udf("language string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table, names = model.lookup(), np.array([*model.languages, UNKNOWN], dtype=object)
        for bodies in batches:
            best, score = np.full(len(bodies), len(names) - 1), np.zeros(len(bodies))
            readable = np.flatnonzero(bodies.notna()) if model.languages else []
            for i in range(0, len(readable), BATCH):
                rows = readable[i : i + BATCH]
                found = model.scores(bodies.iloc[rows].tolist(), table)
                best[rows], score[rows] = found.argmax(axis=1), found.max(axis=1)
            yield pd.DataFrame({"language": names[best], "score": np.clip(score, 0, 1)})

    text = F.col(text) if isinstance(text, str) else text
    return run(F.when(text.rlike(r"\p{L}"), text))
