"""Learning languages from uneven tables made up for the test."""

from __future__ import annotations

import collections
import random

from matchstats.llm import language


def test_a_language_of_mostly_copies_is_learned_from_its_other_texts(spark):
    rng = random.Random(5)
    texts = {lang: ["".join(rng.choice(letters) for _ in range(120)) for _ in range(60)]
             for lang, letters in {"aa": "etaoin shr", "bb": "uvwxyz kqj"}.items()}
    rows = [(text, lang) for lang, some in texts.items() for text in some] + [(texts["aa"][0], "aa")] * 20000
    model = language.fit_language_model(spark.createDataFrame(rows, "text string, lang string"), per_language=20)
    assert collections.Counter(model.languages) == {"aa": language.CENTROIDS, "bb": language.CENTROIDS}
