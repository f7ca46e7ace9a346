"""Remove every passage that occurs more than once.

A suffix array would sort all suffixes of all texts; here only those that
start a repeated passage matter. They are found by hashes of whole strings:

1. A passage belongs to the bucket of its smallest q-gram, so neighbouring
   starts share a bucket and form one row. Most buckets hold one row: what
   starts there occurs once.
2. The other buckets are sorted by the hash of all the text that their rows
   span. Rows next to an equal one repeat as a whole.
3. What is left, mostly at the edges of repeated passages, is compared start
   by start, by the hash of the wanted length from there.

Hashes are computed from prefix sums over the text, so each costs the same
however long its string is. They depend on the text only, so all tasks agree
on them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.batches import Names, mixed, slices
from wordloom.session import materialize

ONCE, REPEATED, OPEN, SAMPLE = range(4)  # SAMPLE: repeated, and open rows are compared with it
GROUPED = 4_000  # rows whose single starts are compared together


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    blocks = np.pad(values, (0, -len(values) % width), mode="edge").reshape(-1, width)
    before = best.accumulate(blocks, axis=1).ravel()
    after = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(after[:n], before[width - 1 : width - 1 + n])


def first_buckets(texts: list[bytes], length: int, q: int) -> dict[str, np.ndarray]:
    """Rows of neighbouring starts with the same smallest q-gram: ``text``,
    ``start``, ``count`` (of starts), ``bucket``, ``piece`` (name of all they
    span) and ``again`` (the q-gram may recur within the row)."""
    raw = np.frombuffer(b"".join(texts), dtype="u1")
    width, limits = length - q + 1, np.cumsum([0, *map(len, texts)])
    names = Names(raw)
    grams = names.every(q)
    least = sliding(np.minimum, grams, width)
    # The last starts of a text would run into the next one.
    inside = np.ones(len(least) + 1, dtype="i4")
    for end in limits[1:]:
        inside[max(0, end - length + 1) : end] = 0
    new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (inside[1:-1] != inside[:-2])]))
    new = np.unique(np.concatenate([new, limits[:-1][limits[:-1] < len(least)]]))
    counts = np.diff(np.append(new, len(least)))
    kept = inside[new] == 1
    start, count = new[kept], counts[kept]

    edge = np.zeros(width - 1, dtype="u8")
    chosen = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, least, edge]), width) == grams)
    near = (grams[chosen[1:]] == grams[chosen[:-1]]) & (np.diff(chosen) < length)
    text = np.searchsorted(limits, start, side="right") - 1
    bucket = least[start]
    return {"text": text, "start": start - limits[text], "count": count, "bucket": bucket.view("i8"),
            "piece": mixed(names.of(start, start + count + length - 1) + count.astype("u8")).view("i8"),
            "again": np.isin(bucket, grams[chosen[1:]][near])}


def neighbour_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide about rows sorted by ``bucket`` and ``piece`` from the rows next
    to them; only the last row of a batch waits for the next batch."""
    held, before, first = None, None, None  # the waiting row, the row before it, the first piece of its bucket
    for batch in chain(batches, [None]):
        parts = [x for x in (held, batch) if x is not None]
        if not sum(map(len, parts)):
            continue
        rows = pd.concat(parts, ignore_index=True)
        n = len(rows) - (batch is not None)
        bucket, piece = rows["bucket"].to_numpy(), rows["piece"].to_numpy()
        joined, equal = np.zeros(len(rows) + 1, bool), np.zeros(len(rows) + 1, bool)  # to the row before
        joined[1:-1] = bucket[1:] == bucket[:-1]
        equal[1:-1] = joined[1:-1] & (piece[1:] == piece[:-1])
        if before is not None:
            joined[0] = before[0] == bucket[0]
            equal[0] = joined[0] and before[1] == piece[0]
        opener = np.maximum.accumulate(np.where(joined[:-1], -1, np.arange(len(rows))))
        firsts = np.where(opener < 0, first if first is not None else 0, piece[opener])
        repeated = equal[:-1] | equal[1:]
        last = repeated & ~equal[1:] & (joined[1:] | (firsts != piece))
        open_ = ~repeated & (joined[:-1] | joined[1:] | rows["again"].to_numpy())
        state = np.select([last, repeated, open_], [SAMPLE, REPEATED, OPEN], ONCE)
        keep = np.flatnonzero(state[:n] != ONCE)
        yield rows.iloc[keep].assign(state=state[keep])[["id", "code", "start", "count", "bucket", "state"]]
        if batch is not None:
            held, first = rows.iloc[n:], firsts[n]
            before = (bucket[n - 1], piece[n - 1]) if n else before


def single_starts(rows: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every start in ``rows`` (with their ``bytes``): its row, its place
    in the row and the name of the ``length`` bytes from there."""
    count = rows["count"].to_numpy()
    row = np.repeat(np.arange(len(rows)), count)
    place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    begin = np.cumsum([0, *(count + length - 1)])[row] + place
    names = Names(np.frombuffer(b"".join(rows["bytes"]), dtype="u1")).of(begin, begin + length)
    return row, place, mixed(names ^ rows["bucket"].to_numpy().view("u8")[row])


def repeated_starts(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """The starts of open ``rows`` whose text recurs in their bucket, joined
    to runs. ``rows`` holds whole buckets."""
    row, place, names = single_starts(rows, length)
    _, group, size = np.unique(names, return_inverse=True, return_counts=True)
    found = np.flatnonzero((size[group] > 1) & (rows["state"].to_numpy() == OPEN)[row])
    new = np.concatenate([[True], (np.diff(found) > 1) | (np.diff(row[found]) > 0)]) if len(found) else np.zeros(0, bool)
    starts = np.flatnonzero(new)
    out = rows.iloc[row[found[starts]]][["id", "code", "start"]].reset_index(drop=True)
    out["start"] += place[found[starts]]
    return out.assign(count=np.diff(np.append(starts, len(found))), name=pd.array([None] * len(starts), dtype="Int64"))


def named_starts(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Every start of ``rows`` with its name, for a comparison elsewhere;
    ``count`` is 0 for those that need no answer."""
    row, place, names = single_starts(rows, length)
    own = rows.iloc[row][["id", "code", "start", "state"]].reset_index(drop=True)
    return own[["id", "code"]].assign(start=own["start"] + place, count=(own["state"] == OPEN).astype("i4"), name=names.view("i8"))


def remove_repeats(df: DataFrame, row_id: str, text: str, *, length: int = 200, q: int = 60, crowded: int = 50_000) -> DataFrame:
    """One row per row of ``df``: its id, ``n_bytes`` (UTF-8), ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` (hex digest of the
    remaining bytes) and ``removed`` (the runs, as ``start`` and ``end``).

    A byte is removed if a string of ``length`` bytes that covers it also
    starts anywhere else in any text, the same one included. No copy stays,
    matches don't cross texts, and strings are judged on the input. Null texts
    count as empty. Rows that repeat both id and text count as copies of each
    other. An empty table gives an empty result.

    Where more than ``crowded`` different surroundings share a q-gram, their
    starts are compared by a grouped count over the cluster and not in a task.
    """
    kind = df.schema[row_id].dataType.simpleString()
    body = F.coalesce(F.col(text), F.lit(""))
    texts = df.select(F.col(row_id).alias("id"), F.xxhash64(body).alias("code"), body.cast("binary").alias("body"))

    def buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            b = b[b["body"].str.len() >= length]
            done = 0
            for part in slices(b["body"].tolist()):
                found = first_buckets(part, length, q)
                own = b.iloc[done + found.pop("text")]
                yield pd.DataFrame({"id": own["id"].to_numpy(), "code": own["code"].to_numpy(), **found})
                done += len(part)

    rows = texts.mapInPandas(buckets, f"id {kind}, code long, start int, count int, bucket long, piece long, again boolean")
    sorted_rows = rows.repartition("bucket").sortWithinPartitions("bucket", "piece")
    states = materialize(sorted_rows.mapInPandas(
        neighbour_states, f"id {kind}, code long, start int, count int, bucket long, state int"))

    def spanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for row in b.itertuples():
                part = pd.DataFrame({c: [p[c] for p in row.parts] for c in ("start", "count", "bucket", "state")})
                cut = [row.body[s : s + n + length - 1] for s, n in zip(part["start"].tolist(), part["count"].tolist())]
                yield part.assign(id=row.id, code=row.code, bytes=cut)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, crowd = None, None  # rows of a bucket that may go on; a bucket too large for one task
        for batch in chain(batches, [None]):
            parts = [x for x in (held, batch) if x is not None]
            if not parts:
                continue
            rows, held = pd.concat(parts, ignore_index=True), None
            if crowd is not None:
                more = rows["bucket"] == crowd
                yield named_starts(rows[more], length)
                rows, crowd = rows[~more], None if not more.all() else crowd
            if not len(rows):
                continue
            bucket = rows["bucket"].to_numpy()
            n = len(rows) if batch is None else int(np.flatnonzero(bucket == bucket[-1])[0])
            start = 0
            for end in [*(np.flatnonzero(np.diff(bucket[:n])) + 1).tolist(), n]:
                if end > start and (end == n or end - start >= GROUPED):
                    yield repeated_starts(rows.iloc[start:end], length)
                    start = end
            held = rows.iloc[n:]
            if len(held) > crowded:
                yield named_starts(held, length)
                held, crowd = None, bucket[-1]

    unsure = states.where(F.col("state").isin(OPEN, SAMPLE)).groupBy("id", "code").agg(
        F.collect_list(F.struct("start", "count", "bucket", "state")).alias("parts"))
    same = lambda other: texts["id"].eqNullSafe(other["id"]) & (texts["code"] == other["code"])
    cut = texts.join(unsure, same(unsure)).select(texts["id"], texts["code"], "body", "parts")
    pieces = cut.mapInPandas(spanned, f"start int, count int, bucket long, state int, id {kind}, code long, bytes binary")
    found = materialize(pieces.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(
        compared, f"id {kind}, code long, start int, count int, name long"))
    shared = found.where("name is not null").groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1")

    runs = (states.where(F.col("state") != OPEN).select("id", "code", "start", "count")
            .union(found.where("name is null").select("id", "code", "start", "count"))
            .union(found.where("count > 0").join(shared, "name").select("id", "code", "start", "count")))
    spans = runs.groupBy("id", "code").agg(F.collect_list(F.struct("start", "count")).alias("spans"))

    def removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame([_without(row.id, row.body, row.spans, length) for row in b.itertuples()],
                               columns=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])

    return texts.join(spans, same(spans), "left").select(texts["id"], "body", "spans").mapInPandas(
        removed, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<start:int,end:int>>")


def _without(row_id: object, body: bytes, spans: list | None, length: int) -> tuple:
    """Digest of ``body`` without the bytes that ``spans`` cover."""
    joined: list[dict[str, int]] = []
    for start, count in sorted((s["start"], s["count"]) for s in ([] if spans is None else spans)):
        end = start + count + length - 1
        if joined and start <= joined[-1]["end"]:
            joined[-1]["end"] = max(joined[-1]["end"], end)
        else:
            joined.append({"start": start, "end": end})
    digest, at = hashlib.sha256(), 0
    for run in joined:
        digest.update(body[at : run["start"]])
        at = run["end"]
    digest.update(body[at:])
    return row_id, len(body), sum(r["end"] - r["start"] for r in joined), len(joined), digest.hexdigest(), joined
