"""Ranked search against scoring every document for every query in plain Python."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchstats.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def _ranking(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    counts = [(i, collections.Counter(_terms(text))) for i, text in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    queries = collections.defaultdict(set)
    for item, text in items:
        queries[item] |= set(_terms(text))
    rows = []
    for item, terms in queries.items():
        scored = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n_docs // length if c else 0
            score = 0
            for t in terms & c.keys():
                df = sum(t in other for _, other in counts)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scored.append((-score, i is None, i or 0))
        rows += [(item, rank, None if no_id else i, -s) for rank, (s, no_id, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(6)
    words = ["".join(rng.choice("abcXYé9") for _ in range(rng.randint(1, 3))) for _ in range(150)]

    def text(n: int) -> str:
        return "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "-", "_"]) for _ in range(n))

    docs = [(i, text(rng.randint(0, 80))) for i in range(150)] + [(200, None), (201, ""), (202, " -- "), (203, text(20000))]
    docs += [(None, docs[3][1]), (300, docs[3][1]), (4, docs[4][1]), (4, docs[4][1])]
    items = [(i, text(rng.randint(1, 12))) for i in range(25)] + [(30, None), (31, ""), (32, "nowhere"), (None, "ab"), (1, text(3)), (2, "a")]
    return docs, items + items[:2]


@pytest.mark.parametrize("batch_terms, slice_bytes", [(1 << 16, 4 << 20), (20, 500)])
def test_ranking_equals_scoring_everything(spark, tables, batch_terms, slice_bytes):
    docs, items = tables
    df = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("score", F.lit("x")).withColumn("query", F.lit(1))
    bench = spark.createDataFrame(items, "item_id int, text string").withColumn("id", F.lit(1))
    got = ranked_search.search_documents(df, bench, top=5, batch_terms=batch_terms, slice_bytes=slice_bytes)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _ranking(docs, items, 5)


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame(tables[0], "doc_id bigint, text string")
    items = spark.createDataFrame(tables[1], "item_id int, text string")
    assert ranked_search.search_documents(docs.limit(0), items).count() == 0
    assert ranked_search.search_documents(docs, items.limit(0)).count() == 0


def test_sketches_never_understate_an_impact():
    terms = collections.Counter({str(i).encode(): i + 1 for i in range(500)})
    bounds = ranked_search._look_up(ranked_search._sketches(terms, 90), np.array([hash(t) for t in terms]))
    exact = [ranked_search._impact(n, 90) for n in terms.values()]
    assert (bounds >= exact).all() and (bounds == exact).mean() > 0.9
