"""Byte-pair encoding against the tokenizer library on whole texts, cut into chunks of many sizes."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from matchstats.llm import byte_pairs


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def _texts() -> list[str | None]:
    """Made-up texts of everything that splitting treats in its own way, in random order."""
    rng = random.Random(2)
    bits = ["'re", "'s", "'", " ", "  ", "\n\n ", "\t", "don't", "wasn'tx", "abc", " def", "été", "日本語。", "漢字", " 12", "345", "½",
            "--", " !?", " ", "　", "\x1c", "\x1f", "\r\n", "<|endoftext|>", "🙂", "é", "ß", " \x00"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(1, 400))) for _ in range(60)]
    return texts + [None, "", " ", "a" * 3000, " " * 500, "é" * 700 + " x", "日" * 300, texts[0], texts[0]]


@pytest.mark.parametrize("chunk", [7, 64, 1 << 18])
def test_chunks_give_the_tokens_of_the_whole_text(spark, vocabulary, chunk):
    rows = [(i if i % 9 else None, text) for i, text in enumerate(_texts())] + [(1, _texts()[1])] * 3
    df = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("tokens", F.lit("x")).withColumn("part", F.lit(1))
    encoded = byte_pairs.encode_texts(df, vocabulary, chunk_chars=chunk)
    assert encoded.columns == ["doc_id", "tokens"]
    decoded = byte_pairs.decode_tokens(byte_pairs.pack_tokens(encoded), vocabulary)
    got = sorted((repr(r.doc_id), r.tokens, bytes(r.decoded), bytes(r.packed)) for r in decoded.collect())
    expected = []
    for i, text in rows:
        ids = vocabulary.encoding.encode_ordinary(text or "")
        expected.append((repr(i), ids, (text or "").encode(), b"".join(t.to_bytes(4, "little") for t in ids)))
    assert got == sorted(expected)


def test_empty_table(spark, vocabulary):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert byte_pairs.encode_texts(none, vocabulary).count() == 0
