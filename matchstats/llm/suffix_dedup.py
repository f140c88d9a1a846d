"""Removing repeated byte strings by prefix doubling over suffixes.

Suffixes are ranked by their first 25 bytes, then by pairs of ranks 25 bytes apart, which
order them by 50 bytes. A suffix leaves as soon as its rank is unique. Ranks are hashes,
grouped by sorting, and two things keep the first round small without losing a repeat:

* a string of 50 bytes can only repeat if the smallest-ranked of its 25-byte pieces does,
  so only suffixes that start such a smallest piece are sent;
* neighbouring strings with the same smallest piece form one run. A run whose whole text
  occurs in an earlier document is settled at once. Only runs whose smallest piece also
  occurs in other surroundings go to the second round string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from matchstats.llm import blocks as B
from matchstats.session import stable

LENGTH = 50
_BYTES = B.table_of_hashes("byte")
_EARLIER, _OTHERS = 1, 2


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = LENGTH) -> DataFrame:
    """One row per row of ``docs``: id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary).

    A byte goes if it lies in a string of ``length`` bytes (an even number) that also
    starts in a document with a smaller id; repeats inside one document stay. ``n_spans``
    counts the removed runs. ``kept`` is what is left of the UTF-8 text, joined. Null texts
    are empty. Ids are integers; null ids come after all others, and rows with equal ids
    never remove each other's text. Other columns are ignored.
    """
    if length % 2:
        raise ValueError("length must be even")

    def runs_of(block: B.Block) -> tuple[B.Questions, np.ndarray, np.ndarray]:
        found = [_runs(block, at, length) for at in range(0, max(1, len(block.data) - length + 1), B.SLICE)]
        keys, checks, first, last = (np.concatenate([f[i] for f in found]) for i in range(4))
        return B.Questions(keys, checks, block.ids[np.searchsorted(block.ends, first, "right")]), first, last

    def strings_of(block: B.Block, run_replies: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and last start of the runs that are settled, and the starts still to be asked."""
        questions, first, last = runs_of(block)
        reply = B.read_reply(questions, run_replies)
        asked, where = B.distinct(questions)
        settled = ((reply & _EARLIER) > 0) | (questions.owners > asked.owners[where])
        open_runs = ~settled & ((reply & _OTHERS) > 0)
        return first[settled], last[settled], _expand(first[open_runs], last[open_runs])

    def ask_strings(block: B.Block, run_replies: list) -> B.Questions:
        starts = strings_of(block, run_replies)[2]
        return _questions(block, starts, length)

    def cut(block: B.Block, replies: list) -> Iterator[dict]:
        first, last, starts = strings_of(block, replies[0])
        questions = _questions(block, starts, length)
        asked, where = B.distinct(questions)
        repeated = (B.read_reply(questions, replies[1]) > 0) | (questions.owners > asked.owners[where])
        steps = np.zeros(len(block.data) + 1, np.int32)
        np.add.at(steps, first, 1)
        np.add.at(steps, last + length, -1)
        np.add.at(steps, starts[repeated], 1)
        np.add.at(steps, starts[repeated] + length, -1)
        gone = np.cumsum(steps[:-1]) > 0
        codes = np.frombuffer(block.data, np.uint8)
        begin = 0
        for key, end in zip(block.rows, block.ends):
            mask = gone[begin:end]
            yield {id_col: key, "n_bytes": int(end - begin), "n_removed": int(mask.sum()), "n_spans": len(B.runs(mask)[0]),
                   "kept": codes[begin:end][~mask].tobytes() if mask.any() else block.data[begin:end]}
            begin = end

    with B.stored_blocks(docs, id_col, text_col) as blocks:
        by_run = B.ask(blocks, lambda block: runs_of(block)[0], _judge_runs)
        by_string = B.ask(blocks, ask_strings, B.earlier_elsewhere, by_run)
        schema = f"`{id_col}` bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
        return stable(B.on_blocks(blocks, cut, schema, by_run, by_string))


def _runs(block: B.Block, at: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, check, first and last start of the runs of strings starting in one slice of the block."""
    half = length // 2
    codes = np.frombuffer(block.data, np.uint8)[at:at + B.SLICE + length - 1]
    if len(codes) < length:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none
    short = B.window_hashes(_BYTES[codes], half)
    smallest = _sliding_min(short, half + 1)
    starts = np.arange(at, at + len(smallest))
    doc = np.repeat(np.arange(len(block.ends)), np.diff(np.clip(block.ends - at, 0, len(smallest)), prepend=0))
    inside = starts + length <= block.ends[doc]
    new = np.concatenate(([True], (smallest[1:] != smallest[:-1]) | (doc[1:] != doc[:-1]) | (inside[1:] != inside[:-1])))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(smallest)) - 1
    keep = inside[first]
    first, last = first[keep], last[keep]
    whole = B.join_hashes(B.join_hashes(short[first], short[first + half]), B.join_hashes(short[last], short[last + half]))
    whole = B.join_hashes(whole, (last - first).astype(np.uint64))
    # A very common smallest piece leaves the check alone to tell runs apart, so it keeps all 64 bits.
    return smallest[first], whole, first + at, last + at


def _questions(block: B.Block, starts: np.ndarray, length: int) -> B.Questions:
    """The rank of the whole string at each of ``starts``: the pair of its halves' ranks."""
    codes = np.frombuffer(block.data, np.uint8)
    keys = np.zeros(len(starts), np.uint64)
    for at in range(0, len(block.data), B.SLICE):
        a, b = np.searchsorted(starts, (at, at + B.SLICE))
        if a < b:
            short = B.window_hashes(_BYTES[codes[at:at + B.SLICE + length - 1]], length // 2)
            keys[a:b] = B.join_hashes(short[starts[a:b] - at], short[starts[a:b] - at + length // 2])
    owners = block.ids[np.searchsorted(block.ends, starts, "right")]
    return B.Questions(keys, np.zeros(len(starts), np.uint32), owners)


def _judge_runs(asked: B.Questions) -> np.ndarray:
    """Whether a run occurs in an earlier document, and for first ones whether its smallest piece has other surroundings."""
    reply = B.earlier_elsewhere(asked)
    order = np.argsort(asked.keys, kind="stable")
    keys, checks, owners = asked.keys[order], asked.checks[order], asked.owners[order]
    if not len(keys):
        return reply
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    varied = np.minimum.reduceat(checks, starts) != np.maximum.reduceat(checks, starts)
    shared = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(owners, starts)
    others = np.zeros(len(keys), bool)
    others[order] = np.repeat(varied & shared, sizes)
    return np.where(reply > 0, _EARLIER, others * _OTHERS)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size, current = 1, values
    while size * 2 <= width:
        current = np.minimum(current[:-size], current[size:])
        size *= 2
    rest = width - size
    return np.minimum(current[:-rest], current[rest:]) if rest else current


def _expand(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All integers in the ranges [first, last], in order."""
    sizes = last - first + 1
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
