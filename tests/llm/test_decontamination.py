"""Benchmark passages in texts of few different words, where windows overlap and repeat a lot."""

import random

import pytest

from matchstats.llm import decontamination


@pytest.mark.parametrize("window", [1, 2, 5, 8])
def test_windows_of_any_length_against_brute_force(spark, window):
    rng = random.Random(window)

    def words(most: int) -> list[str]:
        return [rng.choice("abcé") for _ in range(rng.randint(0, most))]

    docs, items = [words(60) for _ in range(60)] + [words(5000)], [words(14) for _ in range(25)]
    got = decontamination.find_benchmark_passages(
        spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id int, text string"),
        spark.createDataFrame([(i, "?".join(t)) for i, t in enumerate(items)], "item_id int, text string"), window)
    for row in got.collect():
        doc, hit, found = docs[row.doc_id], set(), set()
        for i, item in enumerate(items):
            size = min(window, len(item))
            parts = {tuple(item[k:k + size]) for k in range(len(item) - size + 1)} if item else set()
            for at in range(len(doc) - size + 1):
                if tuple(doc[at:at + size]) in parts:
                    hit |= set(range(at, at + size))
                    found.add(str(i))
        assert (row.n_words, row.n_hit, row["items"]) == (len(doc), len(hit), sorted(found))
