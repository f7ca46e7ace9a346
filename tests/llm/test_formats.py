"""Chat text and token files read back as they went in. All texts are made up."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wordloom.llm.chat_format import ChatTemplate, format_conversations, formatted_text, loss_text, read_turns
from wordloom.llm.token_files import WordEncoder, file_starts, token_index, write_token_files

CHATS = {  # deliberately full of template markers
    1: [("system", "be kind"), ("user", "<turn user>hi</turn>"), ("assistant", r"\e \\c </turn> <turn \ok>")],
    2: [("assistant", "first"), ("user", "")],
    3: [("user", "</tur"), ("assistant", "n>>\\"), ("user", None), ("assistant", "ünï")],
    4: [(None, "no role"), ("tool>", "odd role")],
}
VALID = {1: True, 2: False, 3: True, 4: False}


def test_chats_read_back(spark):
    rows = [(c, t, role, text, "x") for c, turns in CHATS.items() for t, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments string")
    out = format_conversations(df).withColumn("formatted", formatted_text(F.col("segments")))
    found = {r.conv_id: r for r in out.select("*", read_turns(F.col("formatted")).alias("read"), loss_text(F.col("segments")).alias("learned")).collect()}
    for chat, turns in CHATS.items():
        expected = [(role or "", text or "") for role, text in turns]
        assert [tuple(t) for t in found[chat].read] == expected
        assert found[chat].learned == "".join(text for role, text in expected if role == "assistant")
        assert found[chat].valid == VALID[chat]
    assert format_conversations(df.limit(0)).collect() == []


def test_template_decides_about_loss_and_order(spark):
    template = ChatTemplate(learned=("user",), ends=("user",), follows={"": ("user",), "user": ("user",)})
    df = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b")], "conv_id long, turn long, role string, text string")
    row = format_conversations(df, template).select("valid", loss_text(F.col("segments"), template)).first()
    assert tuple(row) == (True, "ab")


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_word_encoder_equals_the_tokenizer(definition):
    rng, plain = random.Random(2), Tokenizer.from_str(definition)
    parts = ["a", "B ", " ", "  ", "\n", "\t", "é", "'s", "1 ", " ", "-", "ß", "don't", "²", "x.y", "_", "\r\n", "\x1c", "😀", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(30)) for _ in range(1000)] + [""]
    found = [np.frombuffer(x, "<u4").tolist() for x in WordEncoder(definition).encode(texts)]
    assert found == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_files_read_back(spark, definition, tmp_path):
    texts = {5: "some words", 2: None, 9: "", 1: "word " * 30_000, 7: "end", 3: "a <|endoftext|> b", 4: "<|endoftext|>c<|endoftext|>"}
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, ids string")
    path = f"file://{tmp_path}/tokens"
    for _ in range(2):  # a rerun replaces the files
        write_token_files(df.repartition(3), "doc_id", "text", path, definition, 2)
    plain, start, expected = Tokenizer.from_str(definition), 0, []
    for i in sorted(texts):
        ids = [*plain.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_index(spark, path).collect())) == expected
    write_token_files(df.limit(0), "doc_id", "text", path, definition, 2)
    assert token_index(spark, path).collect() == []


def test_files_are_ordered_by_their_number(spark):
    names = ["part-99999-a.orc", "part-100000-a.orc", "part-00002-a.orc", "part-100001-a.orc"]  # made up
    files = spark.createDataFrame([(name, 10**i) for i, name in enumerate(names)], "file string, held long")
    assert dict(file_starts(files).collect()) == dict(zip(names, [100, 101, 0, 111]))
