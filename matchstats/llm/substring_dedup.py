"""Removing passages that repeat word for word, found through fixed blocks.

Every document indexes its non-overlapping blocks of 25 words. Any passage of 50 words
contains at least one such block of the document it lies in, so probing the index with
every rolling window of 25 words finds every repeated passage from at least one side. Hits
are extended to all 50-word windows around them, and runs of windows that really repeat
form the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchstats.llm import blocks as B
from matchstats.session import stable

WINDOW_WORDS = 50
# Bits of a hash that the index lookup compares; chance hits only add windows to check.
_ANCHOR_BITS = np.uint64((1 << 48) - 1)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BYTES = B.table_of_hashes("character")
_BASE = 0x5851F42D4C957F2B


@dataclass(frozen=True)
class Words:
    """All words of a block: hash, document number and byte range of each."""
    hashes: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS, keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs``: id, ``n_words``, ``n_removed``, the remaining text and the columns ``keep``.

    A word goes if it lies in a window of ``window`` consecutive words that also starts in
    a document with a smaller id; repeats inside one document stay. Words are runs of
    characters other than ASCII white space, compared as they are. Text around a removed
    passage is joined by one space, and a text without repeats stays as it is; null becomes
    empty. Ids are integers; null ids come after all others, and rows with equal ids never
    remove each other's text. Columns not in ``keep`` are ignored.
    """
    anchor = (window + 1) // 2

    def probes(block: B.Block) -> tuple[Words, np.ndarray, B.Questions]:
        words = words_of(block)
        starts = _starts(words, anchor)
        keys = (B.window_hashes(words.hashes, anchor)[starts] if len(starts) else words.hashes[:0]) & _ANCHOR_BITS
        position = starts - np.searchsorted(words.doc, words.doc[starts])
        indexed = position % anchor == 0
        # Per distinct hash: whether the block indexes it, and whether several of its documents have it.
        order = np.argsort(keys, kind="stable")
        marks = np.zeros(len(keys), np.int64)
        if len(keys):
            first = np.flatnonzero(np.concatenate(([True], np.diff(keys[order]) != 0)))
            ids = block.ids[words.doc[starts]][order]
            several = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first)
            mark = 2 * np.maximum.reduceat(indexed[order].astype(np.int64), first) + several
            marks[order] = np.repeat(mark, np.diff(np.append(first, len(keys))))
        return words, starts, B.Questions(keys, np.zeros(len(keys), np.uint32), marks)

    def candidates(block: B.Block, anchors: list) -> tuple[Words, np.ndarray, B.Questions]:
        words, starts, asked = probes(block)
        hits = starts[B.read_reply(asked, anchors) > 0]
        upto = np.concatenate(([0], np.cumsum(np.bincount(hits, minlength=len(words.doc)))))
        whole = _starts(words, window)
        near = whole[upto[whole + window - anchor + 1] > upto[whole]]
        keys = B.window_hashes(words.hashes, window)[near] if len(near) else words.hashes[:0]
        return words, near, B.Questions(keys, np.zeros(len(keys), np.uint32), block.ids[words.doc[near]])

    def cut(block: B.Block, replies: list) -> Iterator[dict]:
        words, near, questions = candidates(block, replies[0])
        asked, where = B.distinct(questions)
        repeated = (B.read_reply(questions, replies[1]) > 0) | (questions.owners > asked.owners[where])
        gone = B.covered_units(near[repeated], window, len(words.doc))
        bounds = np.searchsorted(words.doc, np.arange(len(block.rows) + 1))
        for i, key in enumerate(block.rows):
            a, b = bounds[i], bounds[i + 1]
            removed = int(gone[a:b].sum())
            text = block.text(i)
            if removed:
                offset = block.ends[i - 1] if i else 0
                first, last = B.runs(~gone[a:b])
                text = b" ".join(text[words.start[a + f] - offset:words.end[a + e - 1] - offset] for f, e in zip(first, last))
            yield {"id": key, "n_words": int(b - a), "n_removed": removed, "text": text.decode("utf-8"),
                   "others": block.others[i] if keep else None}

    with B.stored_blocks(docs, id_col, text_col, keep) as blocks:
        anchors = B.ask(blocks, lambda block: probes(block)[2], _judge_anchors)
        passages = B.ask(blocks, lambda block, replies: candidates(block, replies)[2], B.earlier_elsewhere, anchors)
        schema = StructType.fromDDL("id bigint, n_words bigint, n_removed bigint, text string")
        if keep:
            schema = schema.add("others", docs.select(F.struct(*keep).alias("others")).schema["others"].dataType)
        left = stable(B.on_blocks(blocks, cut, schema, anchors, passages))
    return left.select(F.col("id").alias(id_col), "n_words", "n_removed", F.col("text").alias(text_col),
                       *[F.col("others")[name].alias(name) for name in keep])


def words_of(block: B.Block) -> Words:
    """The words of all documents of a block, hashed in pieces that end between words."""
    codes = np.frombuffer(block.data, np.uint8)
    found = []
    at = 0
    while at < len(codes):
        size = B.SLICE
        while True:
            piece = codes[at:at + size]
            fresh = np.zeros(len(piece) + 1, bool)
            marks = block.ends[np.searchsorted(block.ends, at, "right"):np.searchsorted(block.ends, at + len(piece), "right")] - at
            fresh[marks] = True
            space = _SPACE[piece]
            if at + size >= len(codes):
                stop = len(piece)
                break
            breaks = np.flatnonzero(space | fresh[:-1])
            if len(breaks) and breaks[-1] > 0:
                stop = int(breaks[-1])
                break
            size *= 2
        piece, space, fresh = piece[:stop], space[:stop], fresh[:stop]
        before = np.concatenate(([True], space[:-1])) | fresh
        after = np.concatenate((space[1:] | fresh[1:], [True]))
        start, end = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
        power, inverse = _powers(len(piece) + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[piece] * power[:len(piece)], dtype=np.uint64)))
        hashes = B.join_hashes((sums[end] - sums[start]) * inverse[start], (end - start).astype(np.uint64))
        found.append((hashes, start + at, end + at))
        at += stop
    if not found:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none)
    hashes, start, end = (np.concatenate([f[i] for f in found]) for i in range(3))
    return Words(hashes, np.searchsorted(block.ends, start, "right"), start, end)


_power_table: list[np.ndarray] = []


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if not _power_table or len(_power_table[0]) < size:
        count, tables = max(size, B.SLICE + 1), []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(count, base, np.uint64)
            factors[0] = 1
            tables.append(np.cumprod(factors, dtype=np.uint64))
        _power_table[:] = tables
    return _power_table[0], _power_table[1]


def _starts(words: Words, length: int) -> np.ndarray:
    """Words at which ``length`` consecutive words of one document start."""
    count = len(words.doc) - length + 1
    return np.flatnonzero(words.doc[:count] == words.doc[length - 1:]) if count > 0 else np.zeros(0, np.int64)


def _judge_anchors(asked: B.Questions) -> np.ndarray:
    """1 where a document indexes the hash and at least two documents contain it."""
    order = np.argsort(asked.keys, kind="stable")
    keys, marks = asked.keys[order], asked.owners[order]
    reply = np.zeros(len(keys), np.uint8)
    if len(keys):
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(first, len(keys)))
        found = np.bitwise_or.reduceat(marks, first)
        reply[order] = np.repeat((found >= 2) & ((sizes > 1) | (found % 2 == 1)), sizes)
    return reply
