"""A league's tables and the frames most jobs share, built lazily once per job.

``League`` reads the raw inputs of one folder with explicit schemas and exposes the
derived frames (accepted seats, game ids, results, ...) as cached properties, so a job
that needs several of them builds each plan once and Spark can reuse its exchanges.
Nothing here collects data. Frames with game ids run the numbering while they are built.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from matchstats.operators import ledger, placements, pods, results, rosters, standings
from matchstats.session import stable
from matchstats.sources.tables import read_input


class League:
    def __init__(self, spark: SparkSession, root: str, ingest_once: bool = False):
        self.spark = spark
        self.root = root
        self.ingest_once = ingest_once

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.root, name)

    # Registration -------------------------------------------------------------------
    @cached_property
    def ingested(self) -> rosters.Ingested:
        return rosters.ingest(self.table("rosters"), self.ingest_once)

    @cached_property
    def accepted(self) -> DataFrame:
        return self.ingested.accepted

    @cached_property
    def rejects(self) -> DataFrame:
        return self.ingested.rejects

    @cached_property
    def game_ids(self) -> DataFrame:
        return rosters.game_ids(self.accepted)

    @cached_property
    def seats(self) -> DataFrame:
        """Accepted seats with game_id (and game_date)."""
        ids = self.game_ids.select("game_key", "game_id")
        return self.accepted.join(ids, "game_key")

    # Results --------------------------------------------------------------------------
    @cached_property
    def placed(self) -> DataFrame:
        """Accepted seats (no game id) with their finish place."""
        return results.placed_seats(self.accepted, self.table("finishes"))

    @cached_property
    def firsts(self) -> DataFrame:
        """Winning seat per finished game, without game ids (enough for counts and rates)."""
        return results.pick_winners(self.placed)

    @cached_property
    def winners(self) -> DataFrame:
        """Winning seat per finished game, with its game id."""
        return (self.firsts.join(self.game_ids.select("game_key", "game_id"), "game_key")
                .select("game_id", "game_key", "entry_idx", "player_name", "deck_name", "order_position"))

    @cached_property
    def forms(self) -> DataFrame:
        """The end-of-game form that counts for each game (game_key, turns, date, ...)."""
        return results.latest_game_ends(self.table("game_ends"))

    @cached_property
    def results(self) -> DataFrame:
        return results.record_results(self.winners, self.table("game_ends"))

    @cached_property
    def outcomes(self) -> DataFrame:
        """Accepted seats with won / finished flags (no game ids)."""
        return standings.seat_outcomes(self.accepted, self.firsts)

    @cached_property
    def ordered_outcomes(self) -> DataFrame:
        """Seat outcomes with game ids, stored once for reports that read them several times in game order."""
        return stable(standings.seat_outcomes(self.seats, self.firsts))

    @cached_property
    def pods(self) -> DataFrame:
        return pods.game_pods(self.accepted)

    @cached_property
    def pod_rates(self) -> DataFrame:
        return pods.pod_win_rate(self.outcomes, self.pods)

    # Turn ledger ----------------------------------------------------------------------
    @cached_property
    def cells(self) -> DataFrame:
        return ledger.dedupe_damage(self.table("damage"))

    @cached_property
    def dealt_cells(self) -> DataFrame:
        """The same cells with the block of turns by which they are dealt out."""
        return ledger.dedupe_damage(self.table("damage"), with_block=True)

    @cached_property
    def taken(self) -> DataFrame:
        return ledger.damage_taken(self.dealt_cells)

    @cached_property
    def hits(self) -> DataFrame:
        """Damage cells as sent, for the life ledger."""
        return ledger.cell_hits(self.table("damage"))

    @cached_property
    def marks(self) -> DataFrame:
        return ledger.clean_marks(self.table("turn_marks"))

    @cached_property
    def overrides(self) -> DataFrame:
        return ledger.latest_overrides(self.table("life_overrides"))

    @cached_property
    def lengths(self) -> DataFrame:
        return ledger.game_lengths(self.table("turn_marks"), self.table("damage"), self.table("life_overrides"))

    @cached_property
    def life(self) -> DataFrame:
        return ledger.life_totals(self.accepted, self.lengths, self.hits, self.overrides)

    @cached_property
    def life_spans(self) -> DataFrame:
        """Life totals as spans of turns with each seat's entry_idx, for the per-turn lines."""
        return ledger.life_spans(self.accepted, self.lengths, self.hits, self.overrides)

    @cached_property
    def rounds(self) -> DataFrame:
        return ledger.round_numbers(self.marks)

    @cached_property
    def seated_cells(self) -> DataFrame:
        return ledger.seated_cells(self.dealt_cells, self.accepted, self.lengths)

    @cached_property
    def legacy(self) -> DataFrame:
        return self.table("legacy_results")

    @cached_property
    def aligned(self) -> DataFrame:
        return placements.align_placements(self.legacy)

    def turn_log(self) -> DataFrame:
        """Round, active player and life line for every turn of every accepted game."""
        return ledger.turn_log(self.seats, self.lengths, self.hits, self.overrides, self.table("turn_marks"))
