"""Every job with a SQL statement of its result must return exactly the rows of that SQL."""

from __future__ import annotations

import os

import pytest

from matchstats.plans import expected_sql as X
from matchstats.plans import groups, legacy, registration, results, standings, turns
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck_rows, spark_rows

CASES = {
    "normalize_rosters": (registration.normalize_rosters, X.NORMALIZED_ROSTER_ROWS),
    "ingest_rosters": (registration.ingest_rosters, X.ACCEPTED_SEATS),
    "roster_rejects": (registration.roster_rejects, X.REJECTED_GAMES),
    "assign_game_ids": (registration.assign_game_ids, X.GAME_IDS),
    "current_game_id": (registration.current_game_id, X.HIGHEST_GAME_ID),
    "name_variants": (registration.name_variants, X.NAME_SPELLINGS),
    "pick_winners": (results.pick_winners, X.WINNING_SEATS),
    "record_results": (results.record_results, X.RESULTS),
    "list_winners": (results.list_winners, X.WINNERS_BY_GAME),
    "winner_turns": (results.winner_turns, X.WINNER_TURNS),
    "classify_results": (results.classify_results, X.RESULT_VOCABULARY_FLAGS),
    "win_conditions_by_player": (results.win_conditions_by_player, X.WINS_BY_CONDITION),
    "name_lists": (results.name_lists, X.WINNER_TEXT_BY_DAY),
    "unfinished_games": (results.unfinished_games, X.UNFINISHED_GAMES),
    "tied_games": (results.tied_games, X.TIED_FIRST_PLACES),
    "pod_sizes": (results.pod_sizes, X.GAMES_BY_TABLE_SIZE),
    "longest_games": (results.longest_games, X.LONGEST_RESULTS),
    "turn_count_check": (results.turn_count_check, X.TURN_COUNT_COMPARISON),
    "orphan_turn_data": (results.orphan_turn_data, X.ORPHAN_ROWS),
    "player_win_rate": (standings.player_win_rate, X.PLAYER_WIN_RATES),
    "deck_win_rate": (standings.deck_win_rate, X.DECK_WIN_RATES),
    "deck_turn_win_ave": (standings.deck_turn_win_ave, X.DECK_MEAN_WINNING_TURNS),
    "player_attendance": (standings.player_attendance, X.PLAYER_ATTENDANCE),
    "deck_attendance": (standings.deck_attendance, X.DECK_ATTENDANCE),
    "attendance_history": (standings.attendance_history, X.ATTENDANCE_AT_REGISTRATION),
    "refresh_standings": (standings.refresh_standings, X.STANDINGS),
    "merge_players": (standings.merge_players, X.MERGED_PLAYERS),
    "merge_decks": (standings.merge_decks, X.MERGED_DECKS),
    "append_players": (standings.append_players, X.APPENDED_PLAYERS),
    "append_decks": (standings.append_decks, X.APPENDED_DECKS),
    "list_players": (standings.list_players, X.KNOWN_PLAYERS),
    "list_decks": (standings.list_decks, X.KNOWN_DECKS),
    "standings_by_month": (standings.standings_by_month, X.MONTHLY_STANDINGS),
    "deck_meta_share": (standings.deck_meta_share, X.DECK_SHARE_BY_MONTH),
    "favorite_decks": (standings.favorite_decks, X.MOST_PLAYED_DECKS),
    "win_streaks": (standings.win_streaks, X.WIN_STREAKS),
    "recent_form": (standings.recent_form, X.RECENT_FORM),
    "pod_win_rate": (groups.pod_win_rate, X.POD_WIN_RATES),
    "matchups": (groups.matchups, X.HEAD_TO_HEAD),
    "win_rate_by_position": (groups.win_rate_by_position, X.WIN_RATE_BY_SEAT_POSITION),
    "deck_matchups": (groups.deck_matchups, X.DECK_HEAD_TO_HEAD),
    "opponent_count_approx": (groups.opponent_count_approx, X.OPPONENT_COUNTS),
    "distinct_players_approx": (groups.distinct_players_approx, X.PLAYERS_BY_MONTH),
    "dedupe_damage": (turns.dedupe_damage, X.CELLS),
    "damage_taken": (turns.damage_taken, X.DAMAGE_TAKEN),
    "biggest_hits": (turns.biggest_hits, X.BIGGEST_HITS),
    "round_numbers": (turns.round_numbers, X.ROUND_COUNTER),
    "active_player": (turns.active_player, X.ACTIVE_PLAYERS),
    "life_totals": (turns.life_totals, X.LIFE_TOTALS),
    "turn_summaries": (turns.turn_summaries, X.TURN_LINES),
    "build_turn_log": (turns.build_turn_log, X.TURN_LOG),
    "damage_matrix": (turns.damage_matrix, X.DAMAGE_GRID),
    "damage_matrix_long": (turns.damage_matrix_long, X.DAMAGE_GRID_CELLS),
    "game_damage_totals": (turns.game_damage_totals, X.DAMAGE_PER_SEAT),
    "damage_between_players": (turns.damage_between_players, X.DAMAGE_BETWEEN_PLAYERS),
    "player_by_placement": (legacy.player_by_placement, X.PLAYER_BY_PLACE),
    "placement_by_player": (legacy.placement_by_player, X.PLACEMENT_TOKENS),
    "align_placements": (legacy.align_placements, X.ALIGNED_SEATS),
    "load_legacy_results": (legacy.load_legacy_results, X.LEGACY_WINNERS),
    "pack_placements": (legacy.pack_placements, X.PACKED_PLACEMENTS),
    "player_report": (groups.player_report, X.REPORT_LINES),
    "decks_by_owner": (standings.decks_by_owner, X.DECKS_OF_BUSIEST_OWNER),
    "games_by_player": (standings.games_by_player, X.GAMES_OF_TYPED_NAMES),
    "deck_win_rate_by_position": (groups.deck_win_rate_by_position, X.DECK_WIN_RATE_BY_POSITION),
    "rivalries": (groups.rivalries, X.RIVALRIES),
    "favorite_pods": (groups.favorite_pods, X.MOST_PLAYED_PODS),
    "comeback_rate": (turns.comeback_rate, X.COMEBACKS),
    "turn_pace": (turns.turn_pace, X.TURN_LENGTHS),
    "knockouts": (turns.knockouts, X.KNOCKOUTS),
    "game_recaps": (turns.game_recaps, X.GAME_RECAPS),
    "career_standings": (standings.career_standings, X.CAREERS),
}


FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    assert_same_rows(spark_rows(job(spark, path)), duck_rows(sql, path), name)
