"""Ranked search: the documents that score highest for each of many queries.

A first pass counts how many documents hold each query term. In the second pass every
document folds the impacts of its terms into hashed sketches of coordinatewise maxima. A
query looks its terms up there, which can only overstate the document's score. Documents
are then scored exactly in descending order of this bound, until it falls below the score
that a document needs to be among the best.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

TOP = 10
# Query terms that are looked up in one pass over the documents.
BATCH_TERMS = 1 << 16
# Text whose sketches and term counts a task holds at a time.
SLICE_BYTES = 4 << 20
# Share of the length correction in a score, in percent.
_LENGTH_PERCENT = 90

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NORMAL = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


@dataclass(frozen=True)
class Queries:
    """Distinct terms of some queries: ``ids[i]`` has the terms from ``starts[i]`` up to the next start."""
    ids: list[Any]
    starts: list[int]
    terms: list[bytes]

    def term_lists(self) -> list[list[bytes]]:
        return [self.terms[a:b] for a, b in zip(self.starts, [*self.starts[1:], len(self.terms)])]


@dataclass(frozen=True)
class Statistics:
    """Documents with a term, terms of all documents, and for each query term the documents that hold it."""
    documents: int
    length: int
    holders: dict[bytes, int]

    def weight(self, term: bytes) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.holders.get(term, 0) + 1)))

    def length_factor(self, terms: int) -> int:
        return 100 - _LENGTH_PERCENT + _LENGTH_PERCENT * terms * self.documents // self.length


def search_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                     query_col: str = "item_id", query_text_col: str = "text", batch_terms: int = BATCH_TERMS,
                     slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The ``top`` documents for each query: ``query_col``, rank (from 1), ``id_col`` and score.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z
    lower-cased. A document's score sums, over the query's distinct terms, the weight of the
    term (higher for rarer ones) times its impact, which grows with its count and shrinks
    with the document's length. Only scores above 0 count; equal ones rank by id, null last.
    Rows that repeat a query id are one query with the terms of all; null is an id of its
    own. A query without terms, or without a document, gives no row. Null and empty texts
    have no terms, repeated documents rank one after the other, and other columns are ignored.

    Queries with more than ``batch_terms`` terms in total take several passes over ``docs``.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = queries.schema[query_col].dataType
    schema = StructType([StructField("query", kind), StructField("id", LongType()), StructField("score", LongType())])
    found = docs.sparkSession.createDataFrame([], schema)
    for batch in _batches(queries.select(F.col(query_col).alias("query"), F.col(query_text_col).alias("text")), batch_terms):
        best = texts.mapInArrow(_searcher(batch, collect_statistics(texts, batch), top, slice_bytes, to_arrow_schema(schema)), schema)
        found = found.unionByName(best)
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score")


def collect_statistics(texts: DataFrame, queries: Queries) -> Statistics:
    """Statistics of all ``texts`` (column ``text``) for the terms of ``queries``."""
    wanted = frozenset(queries.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = length = 0
        holders: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                terms = count_terms(text.as_py())
                documents += bool(terms)
                length += terms.total()
                holders.update(terms.keys() & wanted)
        # The first two rows have no term.
        rows = [(None, documents, length), *((term, n, 0) for term, n in holders.items())]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64()))],
                                         names=["term", "documents", "length"])

    counted = texts.select("text").mapInArrow(count, "term binary, documents bigint, length bigint")
    totals = {r.term and bytes(r.term): r for r in counted.groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("length").alias("length")).collect()}
    every = totals.pop(None, None)
    return Statistics(every.documents if every else 0, every.length if every else 0,
                      {term: r.documents for term, r in totals.items()})


def count_terms(text: str | None) -> Counter:
    """How often each term occurs in a text."""
    data = (text or "").encode("utf-8", "replace").translate(_NORMAL)
    terms: Counter = Counter()
    begin = 0
    while begin < len(data):
        end = data.find(b" ", begin + SLICE_BYTES)
        end = len(data) if end < 0 else end
        terms.update(data[begin:end].split())
        begin = end
    return terms


def _query_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(f"({TERM})"))


def _batches(queries: DataFrame, batch_terms: int) -> Iterator[Queries]:
    """The queries with terms, in groups of about ``batch_terms`` terms."""
    terms = queries.select("query", F.explode(_query_terms(F.col("text"))).alias("term")).distinct()
    batch = Queries([], [], [])
    for row in terms.groupBy("query").agg(F.collect_list("term").alias("terms")).toLocalIterator():
        batch.ids.append(row["query"])
        batch.starts.append(len(batch.terms))
        batch.terms.extend(term.encode() for term in row["terms"])
        if len(batch.terms) >= batch_terms:
            yield batch
            batch = Queries([], [], [])
    if batch.ids:
        yield batch


def _searcher(queries: Queries, statistics: Statistics, top: int, slice_bytes: int, schema: pa.Schema):
    """Finds the best documents for each query within one partition."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = {term: statistics.weight(term) for term in queries.terms}
        lists = queries.term_lists()
        hashes = np.array([hash(term) for term in queries.terms], np.int64)
        factors = np.array([weights[term] for term in queries.terms], np.int64)
        best: list[list[tuple]] = [[] for _ in lists]
        needed = np.ones(len(lists), np.int64)

        for ids, counts in _slices(batches, slice_bytes):
            lengths = [statistics.length_factor(terms.total()) for terms in counts]
            bounds = np.empty((len(counts), len(lists)), np.int64)
            for row, (terms, m) in enumerate(zip(counts, lengths)):
                bounds[row] = np.add.reduceat(factors * _look_up(_sketches(terms, m), hashes), queries.starts)
            for q in np.flatnonzero((bounds >= needed).any(axis=0)):
                for row in np.argsort(-bounds[:, q], kind="stable"):
                    if bounds[row, q] < needed[q]:
                        break
                    terms, m = counts[row], lengths[row]
                    score = sum(weights[t] * _impact(terms[t], m) for t in lists[q] if t in terms)
                    if score > 0:
                        # Smaller ids win ties, and null loses them.
                        entry = (score, ids[row] is not None, -(ids[row] or 0))
                        (heapq.heappush if len(best[q]) < top else heapq.heappushpop)(best[q], entry)
                        if len(best[q]) == top:
                            needed[q] = best[q][0][0]

        rows = [(queries.ids[q], -negative if known else None, score)
                for q, entries in enumerate(best) for score, known, negative in entries]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
    return search


def _impact(count, length_factor: int):
    """What ``count`` occurrences of a term add to a score, before the term's weight (numbers or arrays)."""
    return 1000000000 * count // (1000 * count + 8 * length_factor)


def _sketches(terms: Counter, length_factor: int) -> np.ndarray:
    """The largest impact among the terms of each hash, for two hashes, with at least 16 places per distinct term."""
    hashes = np.fromiter(map(hash, terms), np.int64, len(terms))
    impacts = _impact(np.fromiter(terms.values(), np.int64, len(terms)), length_factor)
    sketches = np.zeros((2, 1 << (16 * len(terms)).bit_length()), np.int32)
    for sketch, places in zip(sketches, (hashes, hashes >> 32)):
        np.maximum.at(sketch, places & (len(sketch) - 1), impacts.astype(np.int32))
    return sketches


def _look_up(sketches: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """An upper bound of the impact of each hashed term."""
    last = sketches.shape[1] - 1
    return np.minimum(sketches[0][hashes & last], sketches[1][(hashes >> 32) & last])


def _slices(batches: Iterator[pa.RecordBatch], slice_bytes: int) -> Iterator[tuple[list, list[Counter]]]:
    """Ids and term counts of the documents with terms, for about ``slice_bytes`` of text at a time."""
    ids, counts, size = [], [], 0
    for batch in batches:
        for key, value in zip(batch.column("id").to_pylist(), batch.column("text")):
            text = value.as_py()
            terms = count_terms(text)
            if terms:
                ids.append(key), counts.append(terms)
                size += len(text)
            if size >= slice_bytes:
                yield ids, counts
                ids, counts, size = [], [], 0
    if ids:
        yield ids, counts
