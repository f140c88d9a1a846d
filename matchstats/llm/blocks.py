"""Finding equal pieces of text across a corpus without moving the text.

Documents are packed once into blocks of a few megabytes and stored in a table bucketed by
block. A step reads each block where it lies, hashes pieces of its text, and asks which of
them occur elsewhere: the hashes travel, de-duplicated per block and dealt out by hash, and
a short reply per hash comes back to the block. However often a piece occurs, a block asks
for it once, so a very common passage costs no task more than any other.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from matchstats.session import stable

BLOCK_BYTES = 3 << 20
# Text behind the questions that one task answers at a time.
SHARE_BYTES = 16 << 20
# Positions hashed at a time, so that the arrays stay in the processor's cache.
SLICE = 1 << 16
NO_ID = np.iinfo(np.int64).max

_BLOCK_SCHEMA = "block string, n_bytes bigint, ids array<bigint>, sizes binary, data binary"
_ASK_SCHEMA = "share int, block string, keys binary, checks binary, owners binary"
_REPLY_SCHEMA = "share int, block string, reply binary"


@dataclass(frozen=True)
class Block:
    """The texts of some documents: UTF-8 bytes end to end, with ids (null: ``NO_ID``), end offsets and each row's other columns."""
    rows: list
    ids: np.ndarray
    ends: np.ndarray
    data: bytes
    others: Sequence[dict] = ()

    def text(self, i: int) -> bytes:
        return self.data[self.ends[i - 1] if i else 0:self.ends[i]]


@dataclass(frozen=True)
class Questions:
    """Hashes to ask about: a key, a check (32 or 64 bits) of the rest of the piece, and the asking document."""
    keys: np.ndarray
    checks: np.ndarray
    owners: np.ndarray


@contextmanager
def stored_blocks(docs: DataFrame, id_col: str, text_col: str, keep: Sequence[str] = (), block_bytes: int = BLOCK_BYTES):
    """Pack ``docs`` with the columns ``keep`` into a table of blocks, and drop that table at the end."""
    spark = docs.sparkSession
    name = f"text_blocks_{uuid.uuid4().hex}"
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    shares = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    schema = StructType.fromDDL(_BLOCK_SCHEMA)
    if keep:
        source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"),
                             F.struct(*keep).alias("others"))
        schema = schema.add("others", ArrayType(source.schema["others"].dataType))
    packed = source.mapInArrow(_packer(block_bytes, to_arrow_schema(schema)), schema)
    packed.write.option("compression", "none").bucketBy(shares, "block").saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def ask(blocks: DataFrame, question: Callable[..., Questions], decide: Callable[[Questions], np.ndarray],
        *earlier: DataFrame) -> DataFrame:
    """Replies to every block's questions, one row per block.

    ``question(block, *replies)`` gives a block's questions; ``decide`` gets all questions
    of a share of the keys (each key and check at most once per block, with its smallest
    owner) and returns a small integer for each.
    """
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    shares = max(1, -(-total // SHARE_BYTES))

    def send(block: Block, replies: list) -> Iterator[dict]:
        asked = distinct(question(block, *replies))[0]
        dealt = asked.keys % np.uint64(shares)
        order = np.argsort(dealt, kind="stable")
        bounds = np.searchsorted(dealt[order], np.arange(shares + 1, dtype=np.uint64))
        for share in np.flatnonzero(np.diff(bounds)):
            part = order[bounds[share]:bounds[share + 1]]
            yield {"share": int(share), "keys": _planes(asked.keys[part], 8), "checks": _planes(asked.checks[part]),
                   "owners": _planes(asked.owners[part])}

    def answer(table: pa.Table) -> pa.Table:
        sizes = [len(keys.as_buffer()) // 8 for keys in table.column("keys")]
        joined = Questions(_join_planes(table.column("keys"), sizes), _join_planes(table.column("checks"), sizes),
                           _join_planes(table.column("owners"), sizes, np.int64))
        values = np.split(decide(joined).astype(np.uint8, copy=False), np.cumsum(sizes)[:-1])
        packed = pa.array([pa.compress(v.tobytes(), "zstd", asbytes=True) for v in values], pa.binary())
        return pa.table([table.column("share"), table.column("block"), packed], names=["share", "block", "reply"])

    asked = on_blocks(blocks, send, _ASK_SCHEMA, *earlier)
    replies = asked.groupBy("share").applyInArrow(answer, _REPLY_SCHEMA)
    return stable(replies.groupBy("block").agg(F.collect_list(F.struct("share", "reply")).alias("replies")))


def read_reply(questions: Questions, replies: list) -> np.ndarray:
    """The reply to each of ``questions``, given again as they were asked."""
    asked, inverse = distinct(questions)
    values = np.zeros(len(asked.keys), np.uint8)
    if replies:
        parts = {r["share"]: r["reply"] for r in replies}
        shares = replies[0]["shares"]
        dealt = asked.keys % np.uint64(shares)
        order = np.argsort(dealt, kind="stable")
        bounds = np.searchsorted(dealt[order], np.arange(shares + 1, dtype=np.uint64))
        for share, reply in parts.items():
            part = order[bounds[share]:bounds[share + 1]]
            values[part] = np.frombuffer(pa.decompress(reply, len(part), "zstd", asbytes=True), np.uint8)
    return values[inverse]


def on_blocks(blocks: DataFrame, work: Callable[..., Iterator[dict]], schema: str | StructType, *replies: DataFrame) -> DataFrame:
    """Rows that ``work(block, replies)`` yields for every block; a missing ``block`` field gets its name.

    The table's bucketing lets the joins with the replies leave the text in place.
    """
    shares = max(1, -(-(blocks.agg(F.sum("n_bytes")).first()[0] or 0) // SHARE_BYTES)) if replies else 1
    joined = blocks
    for i, reply in enumerate(replies):
        joined = joined.join(reply.select("block", F.col("replies").alias(f"r{i}")).hint("shuffle_hash"), "block", "left")
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    wanted, rounds, keeps = to_arrow_schema(schema), len(replies), "others" in schema.names
    joined = joined if keeps else joined.drop("others")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                name = batch.column("block")[row].as_py()
                ids = batch.column("ids")[row].as_py()
                ends = np.cumsum(np.frombuffer(batch.column("sizes")[row].as_py(), np.int64))
                data = pa.decompress(batch.column("data")[row].as_py(), int(ends[-1]), "zstd", asbytes=True) if ends[-1] else b""
                others = batch.column("others")[row].as_py() if keeps else ()
                block = Block(ids, np.array([NO_ID if i is None else i for i in ids], np.int64), ends, data, others)
                got = [[{**r, "shares": shares} for r in (batch.column(f"r{i}")[row].as_py() or [])] for i in range(rounds)]
                rows = [{"block": name, **r} for r in work(block, got)]
                if rows:
                    yield pa.RecordBatch.from_pylist([{n: r.get(n) for n in wanted.names} for r in rows], schema=wanted)

    return joined.mapInArrow(run, schema)


def earlier_elsewhere(asked: Questions) -> np.ndarray:
    """1 where a document with a smaller id asks for the same key and check."""
    order, starts = _groups(asked.keys, asked.checks)
    first = np.minimum.reduceat(asked.owners[order], starts) if len(order) else asked.owners
    out = np.zeros(len(order), np.uint8)
    out[order] = asked.owners[order] > np.repeat(first, np.diff(np.append(starts, len(order))))
    return out


def covered_units(removed_starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Mask of units inside any window of ``length`` that starts at ``removed_starts``."""
    steps = np.zeros(total + 1, np.int32)
    np.add.at(steps, removed_starts, 1)
    np.add.at(steps, removed_starts + length, -1)
    return np.cumsum(steps[:-1]) > 0


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.int8), [0]))))
    return edges[::2], edges[1::2]


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring pieces, from the hash of each."""
    mixed = left ^ (left >> np.uint64(32))
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed


def window_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of ``length`` units, by doubling the hashed length."""
    count = len(units) - length + 1
    out, offset, size, current = None, 0, 1, units
    while True:
        if length & size:
            piece = current[offset:offset + count]
            out = piece if out is None else join_hashes(out, piece)
            offset += size
        if size * 2 > length:
            return out
        current = join_hashes(current[:-size], current[size:])
        size *= 2


def table_of_hashes(name: str, size: int = 256) -> np.ndarray:
    """``size`` fixed pseudo-random 64-bit numbers."""
    raw = b"".join(hashlib.blake2b(f"{name}{i}".encode(), digest_size=8).digest() for i in range(size))
    return np.frombuffer(raw, np.uint64)


def _packer(block_bytes: int, schema: pa.Schema):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(ids: list, texts: list[bytes], others: list) -> pa.RecordBatch:
            sizes = np.array([len(t) for t in texts], np.int64)
            data = pa.compress(b"".join(texts), "zstd", asbytes=True)
            # Named by content, so that a task that runs again writes the same block.
            name = hashlib.blake2b(sizes.tobytes() + repr(ids).encode() + data, digest_size=16).hexdigest()
            row = {"block": name, "n_bytes": int(sizes.sum()), "ids": ids, "sizes": sizes.tobytes(), "data": data, "others": others}
            return pa.RecordBatch.from_pylist([{n: row[n] for n in schema.names}], schema=schema)

        ids, texts, others, size = [], [], [], 0
        for batch in batches:
            columns = batch.column(2).to_pylist() if batch.num_columns > 2 else [None] * batch.num_rows
            for key, value, other in zip(batch.column(0).to_pylist(), batch.column(1), columns):
                text = (value.as_py() or "").encode("utf-8", "replace")
                if ids and size + len(text) > block_bytes:
                    yield block(ids, texts, others)
                    ids, texts, others, size = [], [], [], 0
                ids.append(key), texts.append(text), others.append(other)
                size += len(text)
        if ids:
            yield block(ids, texts, others)
    return pack


def _groups(keys: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings equal (key, check) pairs together, and where each group starts."""
    order = np.argsort(keys, kind="stable")
    k = keys[order]
    if checks.any():
        tied = np.append(k[1:] == k[:-1], False)
        tied[1:] |= tied[:-1].copy()
        part = np.flatnonzero(tied)
        again = order[part]
        order[part] = again[np.lexsort((checks[again], keys[again]))]
    c = checks[order]
    new = np.concatenate(([True], (k[1:] != k[:-1]) | (c[1:] != c[:-1]))) if len(k) else np.zeros(0, bool)
    return order, np.flatnonzero(new)


def distinct(asked: Questions) -> tuple[Questions, np.ndarray]:
    """Each (key, check) once with its smallest owner, and where each question went."""
    order, starts = _groups(asked.keys, asked.checks)
    inverse = np.zeros(len(order), np.int64)
    if not len(order):
        return asked, inverse
    inverse[order] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(order))))
    head = order[starts]
    return Questions(asked.keys[head], asked.checks[head], np.minimum.reduceat(asked.owners[order], starts)), inverse


def _planes(values: np.ndarray, least: int = 0) -> bytes:
    """All first bytes, then all second bytes, and so on, which compresses well for sorted or small values.

    High bytes that are zero in every value are left out, down to ``least`` bytes a value.
    """
    used = max(least, -(-int(values.view(f"u{values.itemsize}").max()).bit_length() // 8))
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1)[:, :used].T).tobytes()


def _join_planes(parts: pa.ChunkedArray, sizes: list[int], kind: type | None = None) -> np.ndarray:
    """The values behind several ``_planes`` end to end, in the smallest unsigned type unless ``kind`` names one.

    They are written straight into one array, so that a large share is held only once.
    """
    widths = [len(part.as_buffer()) // size for part, size in zip(parts, sizes)]
    joined, at = np.zeros(sum(sizes), kind or f"u{1 << max(0, max(widths) - 1).bit_length()}"), 0
    places = joined.view(np.uint8).reshape(len(joined), -1)
    for part, size, width in zip(parts, sizes, widths):
        places[at:at + size, :width] = np.frombuffer(part.as_buffer(), np.uint8).reshape(width, size).T
        at += size
    return joined
