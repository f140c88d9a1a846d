"""Finding benchmark passages inside training documents.

One Aho-Corasick automaton holds the benchmark, and every document is scanned once. Word
positions of the matches are mapped back to code point offsets in the original text, so a
caller can cut the passages or drop the documents.

The automaton reads word numbers, not characters. Of an item it holds every second half
window, since each window of consecutive words contains one of these pieces whole. Where a
piece occurs, the windows around it are compared with the item's own, word by word. So an
item costs memory for each word, not for each window.

Normalisation, for both sides: A-Z become a-z; every ASCII character other than letters
and digits separates words; all other characters are word characters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchstats.llm import blocks as B
from matchstats.session import stable

WINDOW_WORDS = 10
# Largest amount of benchmark text held by one automaton, which every Python worker builds once.
AUTOMATON_TEXT_BYTES = 24 << 20

_WORD_BYTES = bytes(range(48, 58)) + bytes(range(97, 123)) + bytes(range(128, 256))
_NORMAL = bytes(c if c in _WORD_BYTES else (c + 32 if 65 <= c <= 90 else 32) for c in range(256))
# Stands for every word that no item has.
_OTHER_WORD = "\0\0"
_SPANS = "array<struct<start:bigint,end:bigint>>"


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                            id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text", automaton_bytes: int = AUTOMATON_TEXT_BYTES,
                            keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_hit``, ``items``, ``spans`` and the columns ``keep``.

    ``n_hit`` counts the document words inside any occurrence of a benchmark window,
    ``items`` lists the ids (as strings, sorted) of the items whose windows occur, and
    ``spans`` gives the hit passages as code point offsets [start, end) in the original
    text. An item shorter than a window is one window; an item without words matches
    nothing. Null or empty texts have no words. Repeated rows are kept as they are, items
    with a null id are reported as ``null``, and all other columns are ignored.

    Benchmark text above ``automaton_bytes`` is split over several automata. Each is applied
    in its own pass, with the documents stored in between, so no task ever holds more than one.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("null")).alias("item"),
                             F.coalesce(F.col(item_text_col), F.lit("")).alias("text")).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-total // automaton_bytes))
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                      F.lit(0).cast("bigint").alias("n_words"), F.array().cast("array<string>").alias("items"),
                      F.array().cast(_SPANS).alias("words"), F.array().cast(_SPANS).alias("spans"),
                      F.struct(F.lit(True).alias("_"), *keep).alias("others"))
    schema = out.schema
    for part in range(parts):
        chosen = items if parts == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        texts = tuple(sorted((row["item"], row["text"]) for row in chosen.toLocalIterator()))
        if part:
            out = stable(out)
        out = out.mapInArrow(_scanner(texts, window, keep_text=part < parts - 1), schema)
    n_hit = F.aggregate("words", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return out.select(F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"), "items", "spans",
                      *[F.col("others")[name].alias(name) for name in keep])


def contaminated(n_hit: Column | str = "n_hit") -> Column:
    """True when any word of the document lies in a benchmark passage."""
    return (F.col(n_hit) if isinstance(n_hit, str) else n_hit) > 0


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_NORMAL).split()


@dataclass(frozen=True)
class _Benchmark:
    """Items in word numbers: two letters stand for a word, and ``words`` holds both as one integer.

    ``hashes``, ``starts`` and ``owners`` list the windows by rising hash. ``short`` has the
    items of less than a window, by their letters.
    """
    window: int
    names: list[str]
    letters: dict[bytes, str]
    automaton: Any
    short: dict[str, list[int]]
    words: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    owners: np.ndarray

    def find(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, set[str]]:
        """Starts and ends of all windows that occur in ``words``, and the items that they are from."""
        text = "".join([self.letters.get(word, _OTHER_WORD) for word in words])
        hits = np.array(list(self.automaton.iter(text)) if self.names else [], np.int64).reshape(-1, 2)
        ends, sizes = (hits[:, 0] + 1) // 2, hits[:, 1]
        whole = [(a, b, self.short[text[2 * a:2 * b]]) for a, b in zip((ends - sizes).tolist(), ends.tolist())
                 if text[2 * a:2 * b] in self.short] if self.short else []
        near = ends[sizes == _piece(self.window)][:, None] - np.arange(_piece(self.window), self.window + 1)
        near = np.unique(near[(near >= 0) & (near <= len(words) - self.window)])
        owners = {i for _, _, items in whole for i in items}
        if len(near):
            numbers = _numbers(text)
            hashes = B.window_hashes(numbers.astype(np.uint64), self.window)[near]
            first, last = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
            places = np.repeat(first - np.cumsum(last - first) + (last - first), last - first) + np.arange((last - first).sum())
            near = np.repeat(near, last - first)
            inside = np.arange(self.window)
            same = (numbers[near[:, None] + inside] == self.words[self.starts[places][:, None] + inside]).all(1)
            near = near[same]
            owners |= set(self.owners[places[same]].tolist())
        starts = np.concatenate((near, np.array([a for a, _, _ in whole], np.int64)))
        ends = np.concatenate((near + self.window, np.array([b for _, b, _ in whole], np.int64)))
        return starts, ends, {self.names[i] for i in owners}


def _piece(window: int) -> int:
    """Words of the pieces in the automaton: every window contains one that starts at a multiple of this."""
    return (window + 1) // 2


def _numbers(letters: str) -> np.ndarray:
    return np.frombuffer(letters.encode("utf-16-le"), np.uint32)


@lru_cache(maxsize=1)
def _load(items: tuple[tuple[str, str], ...], window: int) -> _Benchmark:
    """Build the automaton; a Python worker keeps it for its next tasks."""
    import ahocorasick

    known = sorted({word for _, text in items for word in _words(text)})
    # First and second letters differ, so that a match can't start inside a word. Few of each keep the steps fast.
    base = int(len(known) ** 0.5) + 1
    letters = {word: chr(1 + i // base) + chr(1 + base + i % base) for i, word in enumerate(known)}
    automaton, short, size = ahocorasick.Automaton(ahocorasick.STORE_INTS), {}, _piece(window)
    texts, starts, owners, total = [], [], [], 0
    for i, (_, text) in enumerate(items):
        words = _words(text)
        coded = "".join([letters[word] for word in words])
        if 0 < len(words) < window:
            automaton.add_word(coded, len(words))
            short.setdefault(coded, []).append(i)
        elif words:
            for at in range(0, len(words) - size + 1, size):
                automaton.add_word(coded[2 * at:2 * (at + size)], size)
            starts.append(np.arange(total, total + len(words) - window + 1))
            owners.append(np.full(len(starts[-1]), i))
            texts.append(coded)
            total += len(words)
    if known:
        automaton.make_automaton()
    numbers = _numbers("".join(texts))
    places = np.concatenate([np.zeros(0, np.int64), *starts])
    hashes = B.window_hashes(numbers.astype(np.uint64), window)[places] if len(places) else np.zeros(0, np.uint64)
    order = np.argsort(hashes, kind="stable")
    return _Benchmark(window, [name for name, _ in items] if known else [], letters, automaton, short, numbers,
                      hashes[order], places[order], np.concatenate([np.zeros(0, np.int64), *owners])[order])


def _scanner(items: tuple[tuple[str, str], ...], window: int, keep_text: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = _load(items, window)
        for batch in batches:
            texts = batch.column("text")
            columns = {name: batch.column(name).to_pylist() for name in ("items", "words", "spans")}
            counts = []
            for row, value in enumerate(texts):
                text = value.as_py() or ""
                words = _words(text)
                counts.append(len(words))
                starts, ends, found = benchmark.find(words)
                if found:
                    _add_hits(text, len(words), starts, ends, found, row, columns)
            kept = texts if keep_text else pa.nulls(len(texts), texts.type)
            arrays = [batch.column("id"), kept, pa.array(counts, pa.int64())]
            arrays += [pa.array(columns[name], batch.schema.field(name).type) for name in ("items", "words", "spans")]
            yield pa.RecordBatch.from_arrays([*arrays, batch.column("others")], names=batch.schema.names)
    return scan


def _add_hits(text: str, n_words: int, starts: np.ndarray, ends: np.ndarray, found: set[str], row: int,
              columns: dict[str, list]) -> None:
    """Merge one document's matches into its items, word ranges and text spans."""
    steps = np.zeros(n_words + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    covered = np.cumsum(steps)[:-1] > 0
    for span in columns["words"][row]:
        covered[span["start"]:span["end"]] = True
    first, last = B.runs(covered)

    raw = text.encode("utf-8", "replace")
    bounds, ends = B.runs(np.frombuffer(raw.translate(_NORMAL), np.uint8) != 32)
    code_points = np.concatenate(([0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)))
    begin, end = code_points[bounds[first]], code_points[ends[last - 1]]
    columns["words"][row] = [{"start": int(a), "end": int(b)} for a, b in zip(first, last)]
    columns["spans"][row] = [{"start": int(a), "end": int(b)} for a, b in zip(begin, end)]
    columns["items"][row] = sorted(found | set(columns["items"][row]))
