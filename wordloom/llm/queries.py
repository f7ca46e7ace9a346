"""The training-data jobs over a folder of tables: each function takes the
session and the folder, reads whole tables and returns the full result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import decontamination, exact_dedup, language, mixing, quality, repeated_text, search, sharding, simhash, token_files
from wordloom.session import output_dir

SHARDS = 8
END_ID = 2
#: What ``benchmark_searches`` returns, as SQL for DuckDB.
BENCHMARK_SEARCHES_SQL = Path(__file__).with_name("benchmark_searches.sql").read_text()


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it is in
    (3-word shingles, up to 2 differing bits)."""
    return simhash.near_duplicates(_read(spark, folder, "documents"), "doc_id", "text", words=3, max_bits=2)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are equal but for the case of A-Z, with the one that
    stays: the row of the largest id."""
    return exact_dedup.find_copies(_read(spark, folder, "documents"), "doc_id", "text", keep="largest")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A uniformly random place for every document in 8 shards whose row
    counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.shard_rows(rows, SHARDS, ["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a test item of the benchmark, edited ones too."""
    return decontamination.find_items(
        _read(spark, folder, "documents"), "doc_id", "text", _read(spark, folder, "benchmark"), "item_id", "text"
    ).withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text, source and language section."""
    return quality.score_documents(
        _read(spark, folder, "documents"), _read(spark, folder, "labels"), "doc_id", "text", "source", "lang", "quality")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document. A third of them, chosen by a checksum of
    the id, is held out: the model never learns from these."""
    documents = _read(spark, folder, "documents")
    held_out = lambda row_id: F.coalesce(F.crc32(F.col(row_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language.learn(documents.where(~held_out("doc_id")), "doc_id", "text", "lang")
    found = documents.select("doc_id", held_out("doc_id").alias("held_out"), language.identified("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def document_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents as ORC files and report, from the
    files, where each document lies. ``tokenizer_dir`` holds the tokenizer
    files (default: the environment variable TOKENIZER_DIR)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = output_dir(spark, "document_tokens", folder)
    token_files.write_token_files(_read(spark, folder, "documents"), "doc_id", "text", path, definition, END_ID)
    return token_files.token_index(spark, path)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often, and in which place, each document appears in a corpus whose
    sources are balanced by temperature, repeating none more than twice."""
    used = mixing.mix_sources(_read(spark, folder, "documents"), "doc_id", "source", "text", max_repeats=2.0)
    return used.select("doc_id", "source", "mix_weight", "mix_pass", F.col("mix_order.block").alias("block_order"),
                       F.col("mix_order.row").alias("row_order"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or
    more that occur anywhere else."""
    left = repeated_text.remove_repeats(_read(spark, folder, "documents"), "doc_id", "text", length=200)
    return left.withColumnRenamed("id", "doc_id").drop("removed")


def benchmark_searches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best by their words."""
    found = search.search(_read(spark, folder, "documents"), "doc_id", "text", _read(spark, folder, "benchmark"), "item_id", "text")
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")
