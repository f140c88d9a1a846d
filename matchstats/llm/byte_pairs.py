"""Byte-level BPE encoding of whole texts, and decoding back to their exact bytes.

Tokens never cross the borders of pre-tokens (a word with its leading space, a number, a
run of signs, white space), so a long text can be encoded in parallel. It is cut into
chunks at fixed distances, wherever that falls, and each chunk reaches into the next one.
Both pre-tokenise the overlap from different starts. At the first border on which they
must agree the next chunk takes over, and each encodes the piece between its two such
borders. A text of one chunk never leaves its partition.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# How texts are split into pre-tokens; a vocabulary's ids hold for the pattern it was made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 18
# Rows whose tokens a task holds at a time.
_SLICE_ROWS = 64
# Ends of pre-tokens from whatever start: anything before white space, and a letter or digit
# before a character of another kind.
_AGREED = regex.compile(r"\S(?=[ \t\n\r])|[A-Za-z](?=[\x21-\x40\x5B-\x60\x7B-\x7E])|[0-9](?=[\x21-\x2F\x3A-\x7E])"
                        r"|[ぁ-ゖァ-ヺ一-鿿](?=[、。！，？])")


class Vocabulary:
    """Tokens and their ids. Tasks get the ids alone and build what they need from them once."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a rank file, whose lines hold a token in base64 and its id."""
    with open(path, "rb") as file:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text",
                 chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """One row per row of ``docs``: its id and ``tokens``, the ids of its text (array of int).

    Strings that look like special tokens are ordinary text. Null and empty texts have no
    tokens. Repeated rows and null ids stay, and other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    one_chunk = F.length("text") <= chunk_chars

    def encode(text: str) -> Iterator[tuple]:
        yield (vocabulary.encoding.encode_ordinary(text),)

    def cut(text: str) -> Iterator[tuple]:
        for part, begin in enumerate(range(0, len(text), chunk_chars)):
            yield part, text[begin:_takeover(text, begin + chunk_chars)]

    def encode_piece(chunk: str, part: int) -> Iterator[tuple]:
        yield (vocabulary.encoding.encode_ordinary(chunk[_takeover(chunk, 0) if part else 0:]),)

    short = _map_rows(texts.where(one_chunk), ["text"], encode, "tokens array<int>")
    # Equal long texts are encoded once and counted, so that many copies of one are no hot key.
    long = texts.where(~one_chunk).groupBy("id", "text").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    chunks = _map_rows(long.withColumn("hash", F.sha2("text", 256)), ["text"], cut, "part int, chunk string")
    coded = _map_rows(chunks.withColumn("at", F.col("part")).repartition("id", "hash", "part"), ["chunk", "part"],
                      encode_piece, "tokens array<int>")
    pieces = F.array_sort(F.collect_list(F.struct("at", "tokens")))
    joined = coded.groupBy("id", "hash", "copies").agg(F.flatten(pieces["tokens"]).alias("tokens"))
    every = joined.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return short.unionByName(every.select("id", "tokens")).withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary, tokens_col: str = "tokens", out: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its tokens stand for as column ``out`` (binary)."""
    def decode(tokens: np.ndarray) -> Iterator[tuple]:
        words = vocabulary.tokens
        yield tokens, b"".join([words[i] for i in tokens.tolist()])

    return _map_rows(encoded, [tokens_col], decode, f"`{tokens_col}` array<int>, `{out}` binary")


def pack_tokens(encoded: DataFrame, tokens_col: str = "tokens", out: str = "packed") -> DataFrame:
    """``encoded`` with its tokens as little-endian unsigned 32-bit integers end to end as column ``out`` (binary)."""
    def pack(tokens: np.ndarray) -> Iterator[tuple]:
        yield tokens, tokens.astype("<u4").tobytes()

    return _map_rows(encoded, [tokens_col], pack, f"`{tokens_col}` array<int>, `{out}` binary")


def _takeover(text: str, at: int) -> int:
    """The first border after ``at`` that splitting from any start before it has, or the end of the text."""
    found = _AGREED.search(text, at)
    return found.end() if found else len(text)


def _map_rows(rows: DataFrame, reads: list[str], work: Callable[..., Iterator[tuple]], added: str) -> DataFrame:
    """``rows`` with the columns ``reads`` replaced by the columns ``added``, for each tuple that ``work`` makes of them."""
    others = [f for f in rows.schema.fields if f.name not in reads]
    new = StructType.fromDDL(added)
    kinds = to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, _SLICE_ROWS):
                part = batch.slice(begin, _SLICE_ROWS)
                values = zip(*[_values(part.column(name)) for name in reads])
                made = [(row, new_row) for row, value in enumerate(values) for new_row in work(*value)]
                kept = part.select([f.name for f in others]).take(pa.array([row for row, _ in made], pa.int64()))
                columns = [pa.array([new_row[i] for _, new_row in made], f.type) for i, f in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([*kept.columns, *columns], names=[*kept.schema.names, *kinds.names])

    return rows.mapInArrow(run, StructType([*others, *new.fields]))


def _values(column: pa.Array) -> list:
    """The values of a column, with lists as numpy arrays."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    return [np.asarray(v.values) for v in column]
