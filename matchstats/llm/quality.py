"""Quality rules whose cutoffs come with a guarantee on how many good texts they reject.

Every text gets a few counts (``text_metrics``). Fixed base rules drop very short and very
repetitive texts. Further rules compare a signal with a cutoff learned from labelled
texts, separately per stratum (language; texts without one are a stratum of their own):

* for each signal, cutoffs are tried from the loosest to the strictest. One is certified
  when an exact binomial test shows that it rejects at most ``max_false_rejection`` of the
  stratum's good texts, and testing stops at the first one that fails;
* testing in a fixed order needs no correction between cutoffs of one signal, and the
  error probability is divided by the number of strata and signals (Bonferroni), so all
  certified cutoffs hold together with probability ``1 - error``;
* among the certified cutoffs the one with the best balance is used (bad texts caught
  minus good texts lost, the loosest on ties), and none if it would catch almost nothing;
* a stratum without a certified cutoff is judged by the base rules only.

All of it is built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchstats.session import stable

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_FALSE_REJECTION = 0.05
ERROR = 0.05
MIN_CATCH = 0.05
# Cutoffs per signal, loosest first; a text is rejected when its signal is above.
CUTOFFS: Mapping[str, tuple[float, ...]] = {
    "symbols_per_word": (4.0, 3.0, 2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1, 0.05),
    "repeated_line_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1),
    "chars_per_word": (40.0, 30.0, 25.0, 20.0, 16.0, 14.0, 12.0, 11.0, 10.0),
}


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, evaluating ``value`` once even where ``body`` uses it in a loop."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The text's words as an array; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), SPACE + "+", -1), "")


def line_and_symbol_metrics(text: Column, words: Column) -> dict[str, Column]:
    """Counts of words, characters, symbols and lines; null texts count as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    return {"n_words": F.size(words).cast("bigint"),
            "word_chars": F.length(F.array_join(words, "")).cast("bigint"),
            "n_symbols": F.when(text.rlike(SYMBOL), F.regexp_count(text, F.lit(SYMBOL))).otherwise(0).cast("bigint"),
            "lines": _let(lines, lambda ls: F.struct(
                F.size(ls).cast("bigint").alias("n"),
                (F.size(ls) - F.size(F.array_distinct(ls))).cast("bigint").alias("repeated")))}


def repeated_words(w: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in the text, first ones included.

    ``w`` is the array of words, already evaluated. Windows are sorted by hash within the
    row, neighbours with equal hashes are kept, and their covered positions are counted in
    one pass.
    """
    windows = F.transform(
        F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("h"), i.alias("i")))

    def repeats(s: Column) -> Column:
        following = F.slice(s, 2, F.greatest(F.size(s), F.lit(1)))
        return F.flatten(F.array_compact(F.zip_with(
            s, following, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))))

    starts = F.sort_array(_let(F.sort_array(windows), repeats))
    zero = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    return F.aggregate(starts, zero, lambda a, i: F.struct(
        (a["covered"] + i + 3 - F.greatest(i, a["end"])).alias("covered"), (i + 3).alias("end")),
        lambda a: a["covered"].cast("bigint"))


def _signals(n_words: Column, word_chars: Column, n_symbols: Column, lines: Column) -> dict[str, Column]:
    words = F.greatest(n_words, F.lit(1))
    return {"symbols_per_word": n_symbols / words,
            "repeated_line_share": lines["repeated"] / F.greatest(lines["n"], F.lit(1)),
            "chars_per_word": word_chars / words}


def _log_gamma(x: Column) -> Column:
    """Natural log of the gamma function for x >= 1 (Stirling's series at x + 8)."""
    shift = F.lit(0.0)
    for k in range(8):
        shift = shift + F.log(x + k)
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * F.pow(y, F.lit(5)))
    return (y - 0.5) * F.log(y) - y + 0.9189385332046727 + series - shift


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), for k below the mean; 1 for larger k.

    Terms are summed downwards from k until they are too small to matter.
    """
    k, n = k.cast("double"), n.cast("double")
    top = F.exp(_log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1)
                + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    steps = F.least(k, F.ceil(40 * F.sqrt(n * p * (1 - p)) + 50)).cast("int")
    zero = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(a: Column, j: Column) -> Column:
        term = a["term"] * (k - j + 1) / (n - k + j) * ((1 - p) / p)
        return F.struct(term.alias("term"), (a["sum"] + term).alias("sum"))

    tail = top * F.aggregate(F.slice(F.sequence(F.lit(0), steps), 2, F.greatest(steps, F.lit(1))), zero, add, lambda a: a["sum"])
    return F.when(k < n * p, F.least(tail, F.lit(1.0))).otherwise(1.0)


def learn_cutoffs(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  stratum_col: str = "lang", label_col: str = "quality",
                  max_false_rejection: float = MAX_FALSE_REJECTION, error: float = ERROR,
                  min_catch: float = MIN_CATCH) -> dict[tuple[str | None, str], float]:
    """Certified cutoff per (stratum, signal); pairs without one have no entry.

    Uses every labelled text (label 1 is good, 0 is bad, null is ignored). Texts with a
    null stratum have cutoffs of their own, under the stratum None.
    """
    def levels(words: Column) -> Column:
        def count(m: Column) -> Column:
            signals = _signals(m["n_words"], m["word_chars"], m["n_symbols"], m["lines"])
            # How many cutoffs reject a text says all about one signal: the strictest ones do first.
            return F.struct(*[sum((signals[name] > cut).cast("int") for cut in cuts).alias(name)
                              for name, cuts in CUTOFFS.items()])
        return _let(F.struct(*[c.alias(n) for n, c in line_and_symbol_metrics(F.col(text_col), words).items()]), count)

    measured = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).cast("string").alias("stratum"),
                           _let(words_of(F.col(text_col)), levels).alias("levels"))
    known = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.min(label_col).alias("good"))
    labelled = measured.join(known, "id").select("stratum", "good", "levels.*")
    counts = stable(labelled.groupBy("stratum", "good", *CUTOFFS).agg(F.count(F.lit(1)).alias("texts")))
    strata = counts.where(F.col("stratum").isNotNull()).select("stratum").distinct().count() + 1
    rules = F.array(*[F.struct(F.lit(name).alias("signal"), F.lit(i + 1).alias("level"), F.lit(cut).alias("cutoff"),
                               (F.col(name) >= len(cuts) - i).alias("rejected"))
                      for name, cuts in CUTOFFS.items() for i, cut in enumerate(cuts)])
    tried = counts.select("stratum", "good", "texts", F.explode(rules).alias("r")).select("*", "r.*")
    good, bad, hit = F.col("good") == 1, F.col("good") == 0, F.col("rejected")
    tests = tried.groupBy("stratum", "signal", "level", "cutoff").agg(
        *[F.coalesce(F.sum(F.when(c, F.col("texts"))), F.lit(0)).alias(n) for n, c in
          {"good": good, "lost": good & hit, "bad": bad, "caught": bad & hit}.items()])
    allowed = error / (strata * len(CUTOFFS))
    passed = (F.col("good") > 0) & (binomial_tail(F.col("lost"), F.col("good"), max_false_rejection) <= allowed)
    looser = Window.partitionBy("stratum", "signal").orderBy("level")
    certified = tests.withColumn("certified", F.min(passed).over(looser)).where("certified")
    gain = F.col("caught") / F.greatest(F.col("bad"), F.lit(1)) - F.col("lost") / F.col("good")
    best = certified.withColumn("gain", gain).where(F.col("gain") >= min_catch).groupBy("stratum", "signal").agg(
        F.max_by("cutoff", F.struct("gain", -F.col("level"))).alias("cutoff"))
    return {(r["stratum"], r["signal"]): r["cutoff"] for r in best.collect()}


def judge_quality(docs: DataFrame, cutoffs: Mapping[tuple[str | None, str], float], text_col: str = "text",
                  stratum_col: str = "lang", min_words: int = MIN_WORDS,
                  max_repeated_percent: int = MAX_REPEATED_PERCENT) -> DataFrame:
    """``docs`` with one more column, ``verdict``: the counts, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail the base rules. Each row is judged on its
    own, so repeated rows get equal verdicts. Strata without cutoffs only have the base rules.
    """
    rows = [(stratum, tuple(cutoffs.get((stratum, signal)) for signal in CUTOFFS)) for stratum in {s for s, _ in cutoffs}]
    table = docs.sparkSession.createDataFrame(
        rows, f"_stratum string, _cutoffs struct<{', '.join(f'{signal}: double' for signal in CUTOFFS)}>")
    judged = docs.join(F.broadcast(table), F.col(stratum_col).cast("string").eqNullSafe(F.col("_stratum")), "left")

    def measure(words: Column) -> Column:
        metrics = line_and_symbol_metrics(F.col(text_col), words) | {"n_repeat_words": repeated_words(words)}
        return F.struct(*[c.alias(n) for n, c in metrics.items()])

    def verdict(m: Column) -> Column:
        signals = _signals(m["n_words"], m["word_chars"], m["n_symbols"], m["lines"])
        failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeated_percent * m["n_words"])
        rejected = F.lit(False)
        for signal in CUTOFFS:
            rejected = rejected | F.coalesce(signals[signal] > F.col("_cutoffs")[signal], F.lit(False))
        return F.struct(m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
                        m["n_symbols"].alias("n_symbols"), m["lines"]["repeated"].alias("n_dup_lines"),
                        m["n_repeat_words"].alias("n_repeat_words"), failed.alias("base_failed"),
                        (~failed & ~rejected).alias("kept"))

    return judged.withColumn("verdict", _let(_let(words_of(F.col(text_col)), measure), verdict)).drop("_stratum", "_cutoffs")
