"""Laws the jobs promise: normalization is idempotent, spelling noise and re-uploads change
nothing, and results do not depend on how the input is split."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchstats.functions.names import normalize_name
from matchstats.operators import rosters
from matchstats.sources.schemas import INPUTS
from matchstats.sources.tables import read_input
from tests.helpers import assert_same_rows, spark_rows

# Letters, accents, ASCII and Unicode white space (tab, newline, no-break, ideographic).
_TEXT = st.text(alphabet=st.sampled_from(list("aAbBzZéÉñÑøØßŉǰΐﬁ' -") + ["\t", "\n", " ", "　"]), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(_TEXT, min_size=1, max_size=20))
def test_normalizing_twice_equals_once(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(normalize_name("v").alias("v"))
    twice = once.select(normalize_name("v").alias("v"))
    assert [r.v for r in once.collect()] == [r.v for r in twice.collect()]


def _ingest_rows(spark, df):
    done = rosters.ingest(df)
    return spark_rows(done.accepted), spark_rows(done.rejects)


def test_case_and_surrounding_space_never_change_ingest(spark, small_dir):
    raw = read_input(spark, small_dir, "rosters")
    noisy = raw.select(
        "game_key", "game_date", "entry_idx",
        F.concat(F.lit(" \t"), F.when(F.col("entry_idx") % 2 == 0, F.upper("player")).otherwise(F.lower("player")),
                 F.lit(" ")).alias("player"),
        F.when(F.col("deck").isNull(), F.col("deck")).otherwise(F.concat(F.lower("deck"), F.lit("\n"))).alias("deck"),
        F.concat(F.lit(" "), F.col("pos"), F.lit(" ")).alias("pos"), "submitted_at")
    clean_acc, clean_rej = _ingest_rows(spark, raw)
    noisy_acc, noisy_rej = _ingest_rows(spark, noisy)
    assert_same_rows(noisy_acc, clean_acc, "accepted")
    assert_same_rows(noisy_rej, clean_rej, "rejects")


def test_reuploading_unchanged_changes_nothing(spark, small_dir):
    raw = read_input(spark, small_dir, "rosters")
    later = raw.withColumn("submitted_at", F.col("submitted_at") + F.expr("INTERVAL 3 DAYS"))
    acc, rej = _ingest_rows(spark, raw)
    again_acc, again_rej = _ingest_rows(spark, raw.unionByName(later).unionByName(raw))
    assert_same_rows(again_acc, acc, "accepted")
    assert_same_rows(again_rej, rej, "rejects")


def test_splitting_and_ordering_the_input_changes_nothing(spark, small_dir):
    raw = read_input(spark, small_dir, "rosters")
    shuffled = raw.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    acc, rej = _ingest_rows(spark, raw)
    again_acc, again_rej = _ingest_rows(spark, shuffled)
    assert_same_rows(again_acc, acc, "accepted")
    assert_same_rows(again_rej, rej, "rejects")
    ids = spark_rows(rosters.game_ids(rosters.ingest(raw).accepted))
    assert_same_rows(spark_rows(rosters.game_ids(rosters.ingest(shuffled).accepted)), ids, "game ids")


def test_a_later_correction_turns_a_rejected_game_into_an_accepted_one(spark):
    t0 = dt.datetime(2024, 5, 1, 20, 0)
    day = dt.date(2024, 5, 1)
    # Made-up game: first uploaded with a broken position, then corrected.
    first = [("G", day, 1, "Ann", "Deck", "x", t0), ("G", day, 2, "Bo", "Deck", "2", t0)]
    fix = [("G", day, 1, "Ann", "Deck", "1", t0 + dt.timedelta(hours=1))]
    schema = INPUTS["rosters"]
    before = rosters.ingest(spark.createDataFrame(first, schema))
    after = rosters.ingest(spark.createDataFrame(first + fix, schema))
    assert [r.reason for r in before.rejects.collect()] == ["bad_position"]
    assert after.rejects.count() == 0 and after.accepted.count() == 2


def test_every_job_runs_on_an_empty_league(spark, tmp_path):
    import inspect

    from matchstats.plans import groups, legacy, nightly, registration, results, standings, turns
    from matchstats.streaming import jobs as streams

    root = str(tmp_path / "league")
    for name, schema in INPUTS.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    failed = {}
    for module in (registration, results, standings, groups, turns, legacy, nightly, streams):
        for name, job in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(job).parameters.values())
            if (job.__module__ != module.__name__ or name.startswith("_") or len(params) < 2
                    or [p.name for p in params[:2]] != ["spark", "root"]
                    or any(p.default is inspect.Parameter.empty for p in params[2:])):
                continue
            try:
                job(spark, root).count()
            except Exception as exc:  # collect every failing job, then report them together
                failed[name] = f"{type(exc).__name__}: {str(exc)[:200]}"
    assert not failed, failed


def test_wins_sum_to_results_and_games_to_seats(spark, medium_dir):
    from matchstats.plans import registration, results, standings

    seats = registration.ingest_rosters(spark, medium_dir)
    winners = results.pick_winners(spark, medium_dir)
    players = standings.player_win_rate(spark, medium_dir).agg(F.sum("games"), F.sum("wins")).collect()[0]
    assert players[0] == seats.count() and players[1] == winners.count()
    decks = standings.deck_win_rate(spark, medium_dir).agg(F.sum("games"), F.sum("wins")).collect()[0]
    assert decks[0] == seats.where(F.col("deck_name").isNotNull()).count()
    assert decks[1] == winners.where(F.col("deck_name").isNotNull()).count()
