"""The text operators against plain Python on small made-up rows with nulls, repeats and odd texts."""

from __future__ import annotations

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from matchstats.llm import (chat, decontamination, language, licenses, mixing, near_duplicates, page_text, quality,
                            substring_dedup, suffix_dedup)

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(seed: int = 3) -> list[str | None]:
    """Made-up texts: shared passages, near copies, exact copies, one long text and edge cases."""
    rng = random.Random(seed)

    def words(n: int) -> list[str]:
        return ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(n)]

    shared, source = words(70), words(300)
    texts = [" ".join(words(rng.randint(1, 200))) for _ in range(12)]
    texts += [" ".join(words(20) + shared[rng.randint(0, 15):] + words(9)) for _ in range(6)]
    for _ in range(8):
        copy = list(source)
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(300)] = "CHANGED"
        texts.append(" ".join(copy))
    return texts + [None, "", "  \n ", "one", "One", "a b c", texts[0], texts[0], "\n".join(words(30000)), "é" * 80, "é" * 90]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, "en") for i, text in enumerate(_texts())]
    random.Random(1).shuffle(rows)
    # Columns with the names that the operators use inside must not disturb them.
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    return df.withColumn("id", F.lit("x")).withColumn("n", F.lit(1)).withColumn("block", F.lit(2)), sorted(rows)


def _covered(units: dict, length: int) -> dict:
    first: dict = {}
    for key, seq in sorted(units.items()):
        for at in range(len(seq) - length + 1):
            first.setdefault(seq[at:at + length], key)
    marks = {key: bytearray(len(seq)) for key, seq in units.items()}
    for key, seq in units.items():
        for at in range(len(seq) - length + 1):
            if first[seq[at:at + length]] < key:
                marks[key][at:at + length] = b"\x01" * length
    return marks


def test_repeated_bytes(corpus):
    df, rows = corpus
    units = {i: (text or "").encode() for i, text, *_ in rows}
    marks = _covered(units, 50)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeated_bytes(df).collect()}
    assert got == {i: (len(u), sum(marks[i]), len(re.findall(b"\x01+", bytes(marks[i]))),
                       bytes(c for c, m in zip(u, marks[i]) if not m)) for i, u in units.items()}


def test_repeated_passages(corpus):
    df, rows = corpus
    units = {i: tuple(SPLIT.findall(text or "")) for i, text, *_ in rows}
    marks = _covered(units, 50)
    found = substring_dedup.remove_repeated_passages(df).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, SPLIT.findall(r.text or "")) for r in found} == {
        i: (len(u), sum(marks[i]), [w for w, m in zip(u, marks[i]) if not m]) for i, u in units.items()}


def test_near_duplicates_in_one_part_and_in_several(corpus):
    df, rows = corpus
    sets = {}
    for i, text, *_ in rows:
        words = SPLIT.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    expected = {i: (len(s), label[i]) for i, s in sets.items()}
    for part in (near_duplicates.PART_SHINGLES, 600):
        got = near_duplicates.link_near_duplicates(df, part_shingles=part)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == expected


def test_benchmark_passages_over_one_and_several_automata(spark, corpus):
    df, rows = corpus
    texts = dict((i, t) for i, t, *_ in rows)
    items = [(1, " ".join(SPLIT.findall(texts[3] or "")[:12])), (2, "A,b;C"), (3, None), (3, ""), (None, "ÉÉ éé")]
    items += [(4, texts[20][100:260]), (4, texts[20][100:260])]
    bench = spark.createDataFrame(items, "item_id int, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))

    windows = collections.defaultdict(set)
    for item, text in items:
        found = words(text)
        for at in range(max(1, len(found) - 9) if found else 0):
            windows[tuple(found[at:at + 10])].add("null" if item is None else str(item))
    expected = {}
    for i, text in texts.items():
        found, hit, ids = words(text), set(), set()
        for window, owners in windows.items():
            for at in range(len(found) - len(window) + 1):
                if tuple(found[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    ids |= owners
        expected[i] = (len(found), len(hit), sorted(ids))
    for size in (1 << 20, 60):
        got = decontamination.find_benchmark_passages(df, bench, automaton_bytes=size).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.items) for r in got} == expected
        for r in got:
            assert sum(len(words(texts[r.doc_id][s.start:s.end])) for s in r.spans) == r.n_hit


def test_quality_counts_and_exact_binomial_bound(spark, corpus):
    from math import comb
    df, rows = corpus
    got = {r.doc_id: r.verdict for r in quality.judge_quality(df, {("en", "chars_per_word"): 1.0}).collect()}
    for i, text, *_ in rows:
        words = SPLIT.findall(text or "")
        seen = collections.Counter(zip(words, words[1:], words[2:]))
        hit = {k + j for k in range(len(words) - 2) if seen[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if SPLIT.search(line)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].n_dup_lines) == (
            len(words), sum(map(len, words)), len(hit), len(lines) - len(set(lines)))
        assert got[i].base_failed == (len(words) < 50 or 100 * len(hit) > 50 * len(words)) and not got[i].kept
    for k, n in ((0, 40), (3, 500), (9, 2000)):
        exact = sum(comb(n, j) * 0.02 ** j * 0.98 ** (n - j) for j in range(k + 1))
        value = spark.range(1).select(quality.binomial_tail(F.lit(k), F.lit(n), 0.02).alias("p")).first().p
        assert value == pytest.approx(exact if k < n * 0.02 else 1.0, rel=1e-6)


def test_mix_meets_every_target_and_reruns_agree(corpus):
    df, rows = corpus
    order = mixing.mix_sources(df).collect()
    taken, sizes, targets = collections.Counter(), collections.Counter(), {}
    for r in order:
        taken[r.source] += r.taken
        sizes[r.source] += r.size * (r["copy"] == 0)
        targets[r.source] = r.target
        assert 0 <= r.taken <= r.size
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 1 and target <= 2 * sizes[source]
    assert [tuple(r) for r in order] == [tuple(r) for r in mixing.mix_sources(df).collect()]


def test_chat_windows_read_back_exactly(spark):
    # Made-up turns that contain the markup itself.
    hostile = ["</turn>\n", "\\", "<turn user>\nhi</turn>", "a\\</turn>\\", "<", ">\n", None, "", "x" * 90, "<\\turn"]
    turns = [(c, t, role, hostile[(c + t) % 10]) for c in range(10) for t, role in enumerate(["system", "user", "assistant", "user", "assistant"])]
    turns += [(3, None, None, "odd"), (3, 1, "user", "again"), (3, 1, "user", "again")]
    df = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string").withColumn("window", F.lit(0))
    windows = chat.format_conversations(df, window_tokens=12, history_tokens=6)
    assert windows.agg(F.max("window")).first()[0] > 2 and windows.agg(F.max("repeated")).first()[0] > 1
    read = windows.select("conv_id", "window", chat.read_turns(F.col("text"), F.col("repeated")).alias("turns"),
                          chat.read_loss(F.col("text"), F.col("loss")).alias("loss")).orderBy("conv_id", "window").collect()
    for conv in range(10):
        said = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in turns if c == conv)
        mine = [r for r in read if r.conv_id == conv]
        assert [(t.role, t.text) for r in mine for t in r.turns] == [(role, text) for _, role, text in said]
        assert "".join(r.loss for r in mine) == "".join(text for _, role, text in said if role == "assistant")


def test_language_of_held_out_texts(spark):
    rng = random.Random(5)
    letters = {"aa": "etaoin shr", "bb": "uvwxyz kqj"}
    rows = [(i, "".join(rng.choice(letters[lang]) for _ in range(120)), lang) for i in range(60) for lang in letters]
    df = spark.createDataFrame(rows + [(99, None, "aa"), (98, "123 !", "bb"), (97, "aeta", None)], "doc_id int, text string, lang string")
    model = language.fit_language_model(df.where("doc_id < 40"))
    got = language.identify_language(df.where("doc_id >= 40"), model).join(df, "doc_id").where("doc_id < 90")
    assert language.identify_language(df.where("doc_id >= 98"), model).where("lang_pred <> 'und' OR score <> 0").count() == 0
    right = {(r.doc_id, r.lang_pred) for r in got.collect()}
    assert right == {(i, lang) for i in range(40, 60) for lang in letters}


def test_license_notices_and_other_uses(spark):
    rows = [(1, "Text.\nReleased under the MIT License."), (2, "The bar lost its license in May."), (3, None), (4, ""),
            (5, "word " * 100 + "Licensed under the Apache License, Version 2.0. " + "word " * 100), (6, "Licensed under CC BY-NC 3.0")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id int, text string"), licenses.train_license_model(spark))
    assert {r.doc_id: r.families for r in found.collect()} == {1: ["mit"], 2: [], 3: [], 4: [], 5: ["apache"], 6: ["cc-by-nc"]}


def test_main_text_of_pages(spark):
    page = ("<html><head><title>No</title></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'><p>We use cookies.</p></div>"
            "<article><h1>Title &amp; more</h1><p>First\n  part.<p>Second <b>part</b>.<div class='comments'><p>Nice!</p></div></article>"
            "<script>var a='<p>x</p>';</script><footer>Imprint</footer></body>")
    df = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<<>")], "page_id int, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_main_text(df, page_text.train_page_model(200)).collect()}
    assert got[1] == "Title & more\nFirst part.\nSecond part ." or got[1] == "Title & more\nFirst part.\nSecond part."
    assert got[2] == "" and got[3] == ""


@pytest.mark.parametrize("operator", [suffix_dedup.remove_repeated_bytes, substring_dedup.remove_repeated_passages,
                                      near_duplicates.link_near_duplicates, mixing.mix_sources])
def test_empty_tables_give_empty_results(corpus, operator):
    assert operator(corpus[0].limit(0)).count() == 0


def test_empty_tables_train_and_judge_nothing(spark, corpus):
    df, none = corpus[0], corpus[0].limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality.learn_cutoffs(none, labels) == {} == quality.learn_cutoffs(df, labels)
    assert quality.judge_quality(none, {}).count() == 0
    untrained = language.fit_language_model(none)
    assert {(r.lang_pred, r.score) for r in language.identify_language(df, untrained).collect()} == {("und", 0.0)}
    assert language.identify_language(none, untrained).count() == 0
    items = spark.createDataFrame([], "item_id int, text string")
    assert decontamination.find_benchmark_passages(df, items).where("n_hit > 0 OR size(items) > 0").count() == 0
    assert decontamination.find_benchmark_passages(none, items).count() == 0
    pages = spark.createDataFrame([], "page_id int, url string, html string")
    assert page_text.extract_main_text(pages, page_text.train_page_model(20)).count() == 0
    turns = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert chat.summarize_windows(chat.format_conversations(turns)).count() == 0
