"""Token ids of documents as ORC files that many readers can share.

Documents are ordered by id over all files. ORC keeps the ids in run-length
encoded integer streams, cut into stripes that can be read in parallel; row
indexes and a Bloom filter on the document id let a reader skip the stripes
and row groups that can't hold a document it looks for.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wordloom.llm.batches import slices
from wordloom.session import materialize

#: In the byte-level split pattern a piece always starts at a single space between two other characters.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: The split pattern of byte-level vocabularies, for characters that all versions of Unicode put in the same classes.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
SETTLED = re.compile("[\t\n\r -~\u00a1-\u00b1\u00b4-\u00b8\u00ba\u00bb\u00bf-\u0377\u0400-\u052f]*")
KEPT_WORDS = 350_000

#: Byte-level vocabularies write each byte as one printable character: itself, or the next free one from 256 on.
_printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: chr(b) for b in _printable} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _printable)}

SPACE = BYTE_CHARS[ord(" ")]


class OddSpace(Exception):
    """A space stands next to other white space, so it doesn't start a piece."""


class Known(dict):
    """What ``make`` gives for each key, kept until it wasn't used for long."""

    def __init__(self, make: Callable[[str], bytes]) -> None:
        self.make, self.older = make, {}

    def __missing__(self, key: str) -> bytes:
        found = self[key] = self.older.get(key) or self.make(key)
        return found

    def trim(self, most: int) -> None:
        if len(self) > most:
            self.older = dict(self)
            self.clear()


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer word by word, so that a
    word seen before costs one look-up. Control strings of the tokenizer that
    stand in a text get their own ids, as in its ``encode``; they must hold no
    space."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize
        self.control = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words, self.pieces = Known(self._word), Known(self._piece)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        self.words.trim(KEPT_WORDS)
        self.pieces.trim(KEPT_WORDS)
        return [self._text(text) for text in texts]

    def _text(self, text: str) -> bytes:
        if any(control in text for control in self.control):
            return self._whole(text)
        first, *words = text.split(" ")
        try:
            if not words or first and not first[-1].isspace():
                return self._run(first) + b"".join(map(self.words.__getitem__, words))
        except OddSpace:
            pass
        first, *words = CUT.split(text)
        return self._run(first) + b"".join([self._run(" " + word) for word in words])

    def _word(self, word: str) -> bytes:
        """Ids of a word that follows a single space."""
        if word.isalpha():
            return self.pieces[" " + word]
        if not word or word[0].isspace() or word[-1].isspace():
            raise OddSpace
        return self._run(" " + word)

    def _run(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text))) if SETTLED.fullmatch(text) else self._whole(text)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        chars = SPACE + piece[1:] if piece[0] == " " and piece[1:].isalnum() and piece.isascii() else "".join(
            map(BYTE_CHARS.__getitem__, piece.encode()))
        return array("I", [token.id for token in self.merge(chars)]).tobytes()


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python process: tasks that follow each other share
    the words it knows."""
    return WordEncoder(definition)


def write_token_files(df: DataFrame, row_id: str, text: str, path: str, definition: str, end_id: int,
                      *, stripe_bytes: int = 64 << 20, index_rows: int = 1000) -> None:
    """Encode whole texts and write them to ``path``, replacing what is there:
    ORC files with the columns ``doc_id`` and ``ids`` (array of int), in
    ascending order of the id over the files in order of their names.

    ``definition`` is the content of the tokenizer's JSON file. ``end_id`` is
    appended to every document; a null text counts as empty and gives only
    that. Null ids come first and repeated rows are written each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(definition), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            done = 0
            for part in slices(batch.column(1).to_pylist()):
                found = [ids + end for ids in encoder.encode(part)]
                offsets = np.cumsum([0, *(len(x) // 4 for x in found)], dtype="i4")
                values = pa.array(np.frombuffer(b"".join(found), dtype="<i4"))
                ids = pa.ListArray.from_arrays(pa.array(offsets), values)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(part)), ids], ["doc_id", "ids"])
                done += len(part)

    kind = df.schema[row_id].dataType.simpleString()
    rows = df.select(F.col(row_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(run, f"doc_id {kind}, ids array<int>").write.mode("overwrite")
     .option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", index_rows)
     .option("orc.stripe.size", stripe_bytes).orc(path))


def file_starts(files: DataFrame) -> DataFrame:
    """``file`` and ``before``, the sum of ``held`` over all files before it.
    Spark numbers its files in their names; from 100,000 on, these numbers are
    longer and names no longer sort as text."""
    number = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    # One row per file, so the running sum is small.
    order = Window.orderBy(number, "file")
    return files.select("file", (F.sum("held").over(order) - F.col("held")).alias("before"))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """What the files at ``path`` hold, read back from them: ``doc_id``,
    ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``
    (of the ids as little-endian 32-bit integers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ends, raw = lists.offsets.to_numpy(), memoryview(np.ascontiguousarray(lists.values.to_numpy(), dtype="<i4")).cast("B")
            crcs = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends).astype("i8")), pa.array(crcs, pa.int64())],
                ["file", "doc_id", "n_tokens", "ids_crc32"])

    stored = spark.read.orc(path)
    kind = stored.schema["doc_id"].dataType.simpleString()
    found = materialize(stored.select(F.col("_metadata.file_name").alias("file"), "doc_id", "ids").mapInArrow(
        run, f"file string, doc_id {kind}, n_tokens long, ids_crc32 long"))
    starts = file_starts(found.groupBy("file").agg(F.sum("n_tokens").alias("held")))
    inside = Window.partitionBy("file").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("before") + F.sum("n_tokens").over(inside) - F.col("n_tokens")
    return found.join(starts, "file").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
