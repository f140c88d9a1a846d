"""Explicit schemas of the league's input and stored tables (never inferred)."""

from pyspark.sql import types as T

S, I, L, D, DT, TS, B = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                         T.DateType(), T.TimestampType(), T.BooleanType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Raw inputs, as the tracker and its upload service deliver them.
INPUTS: dict[str, T.StructType] = {
    "rosters": _struct(("game_key", S), ("game_date", DT), ("entry_idx", I), ("player", S),
                       ("deck", S), ("pos", S), ("submitted_at", TS)),
    "damage": _struct(("cell_id", L), ("game_key", S), ("turn_seq", I), ("source", S),
                      ("target", S), ("amount", I), ("ts", TS)),
    "turn_marks": _struct(("game_key", S), ("turn_seq", I), ("round_delta", I),
                          ("selected_player", S), ("ts", TS)),
    "life_overrides": _struct(("game_key", S), ("turn_seq", I), ("player_name", S), ("life", I),
                              ("ts", TS)),
    "finishes": _struct(("game_key", S), ("entry_idx", I), ("finish_place", I), ("entered_at", TS)),
    "game_ends": _struct(("game_key", S), ("turns", I), ("ended_on", DT), ("win_con", S),
                         ("win_details", S), ("ended_at", TS)),
    "legacy_results": _struct(("game_key", S), ("played_on", DT), ("finish_map", S),
                              ("order_map", S), ("deck_map", S), ("exported_at", TS)),
    "player_book": _struct(("name", S), ("win_rate", D), ("games", L)),
    "deck_book": _struct(("name", S), ("owner", S), ("win_rate", D), ("turn_win_ave", D),
                         ("games", L)),
}

# Stored tables written by the registration, results and turn-log jobs.
SEATS = _struct(("game_id", L), ("game_key", S), ("entry_idx", I), ("player_name", S),
                ("deck_name", S), ("order_position", I))
REJECTS = _struct(("game_key", S), ("reason", S), ("seats", I))
PLAYERS = _struct(("name", S), ("win_rate", D), ("games", L))
DECKS = _struct(("name", S), ("owner", S), ("win_rate", D), ("turn_win_ave", D), ("games", L))
WINNERS = _struct(("game_id", L), ("game_key", S), ("winner", S), ("deck_name", S), ("position", I),
                  ("style", S), ("turns", I), ("date", DT), ("win_con", S), ("win_details", S))
TURNS = _struct(("game_id", L), ("game_key", S), ("turn_seq", I), ("round", I), ("player_turn", S),
                ("turn_events", S))
STANDINGS = _struct(("player_name", S), ("games", L), ("wins", L), ("win_rate", D),
                    ("attendance_pct", D))
