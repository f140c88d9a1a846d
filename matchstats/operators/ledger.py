"""The turn ledger: damage, life totals, round counter, active player and the damage grid.

The turn tables are the largest inputs. Their rows are dealt out by game and block of
turns (column ``_blk``), and copies, sums and running values are worked out where the rows
then lie, so they move once or twice in all. Neighbouring rows of a game stay together,
which keeps what is moved small, and a very long game is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchstats.functions.vocab import STARTING_LIFE
from matchstats.operators.scans import SCAN_BLOCK, prefix_scan
from matchstats.session import stable
from matchstats.sources.store import lookup

# Turn rows that a task of the life scan should hold: about 50 MB, so that it sorts them in memory.
TASK_ROWS = 1 << 18
# With more partitions than this, Spark sorts rows before it sends them, and then those sorts spill.
MOST_TASKS = 200


def _block(block: int = SCAN_BLOCK) -> F.Column:
    """Number of the block that holds a row's turn; turns below 1 go with the first block."""
    return F.greatest(F.lit(0), F.floor((F.col("turn_seq") - 1) / block)).cast("bigint")


def _partitions(*tables: DataFrame) -> list[int]:
    """How many partitions the rows of turn tables are dealt out to; empty leaves it to Spark.

    Spark merges partitions by their compressed size. Turn rows compress well, so with many of
    them a merged partition would be sorted on disk: their number then sets the partitions.
    """
    tasks = min(MOST_TASKS, -(-sum(table.count() for table in tables) // TASK_ROWS))
    return [tasks] if tasks > tables[0].sparkSession.sparkContext.defaultParallelism else []


def _with_block(df: DataFrame, *keys: str) -> list[str]:
    """``keys``, and the block of turns if ``df`` has it: rows already dealt out by it then stay where they are."""
    return [*keys, *(["_blk"] if "_blk" in df.columns else [])]


def dedupe_damage(damage: DataFrame, with_block: bool = False) -> DataFrame:
    """One row per cell id.

    Copies of a cell are identical rows, so removing repeated rows keeps exactly one
    per cell id. ``with_block`` keeps the block of turns by which the rows are dealt out.
    """
    cells = damage.withColumn("_blk", _block()).repartition("game_key", "_blk").distinct()
    return cells if with_block else cells.drop("_blk")


def damage_taken(cells: DataFrame) -> DataFrame:
    """Column sums of each turn's damage grid: life lost per (game, turn, target)."""
    return cells.groupBy(*_with_block(cells, "game_key", "turn_seq", "target")).agg(
        F.sum(F.coalesce("amount", F.lit(0))).cast("bigint").alias("damage_taken")).drop("_blk")


def cell_hits(damage: DataFrame) -> DataFrame:
    """Life lost per damage cell as sent, for ``life_spans``, which drops re-sent cells where the rows meet.

    ``_copy`` is a hash of the whole row, so it is the same for copies only. A hash skips
    nulls, so it also takes in which values are null.
    """
    values = [v for c in damage.columns for v in (F.col(c), F.col(c).isNull())]
    return damage.select("game_key", "turn_seq", "target", F.coalesce("amount", F.lit(0)).cast("bigint").alias("damage_taken"),
                         F.xxhash64(*values).alias("_copy"))


def biggest_hits(taken: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` largest per-turn totals; a per-partition top-k, then one merge of k rows each."""
    order = [F.col("damage_taken").desc(), F.col("game_key").asc(), F.col("turn_seq").asc(), F.col("target").asc()]
    best = taken.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                       "game_key", "turn_seq", "target", "damage_taken")


def clean_marks(turn_marks: DataFrame) -> DataFrame:
    """One turn-mark row per (game_key, turn_seq); rows sharing that key are copies."""
    dealt = turn_marks.withColumn("_blk", _block()).repartition("game_key", "_blk")
    return dealt.groupBy("game_key", "_blk", "turn_seq").agg(
        F.max("round_delta").alias("round_delta"), F.max("selected_player").alias("selected_player")).drop("_blk")


def round_numbers(marks: DataFrame) -> DataFrame:
    """Round at each logged turn: 1 plus the presses so far, ordered by turn_seq only."""
    scanned = prefix_scan(marks.select("game_key", "turn_seq", "round_delta"), ["game_key"], "turn_seq",
                          sums={"_presses": "round_delta"})
    return scanned.select("game_key", "turn_seq", (F.lit(1) + F.col("_presses")).cast("int").alias("round"))


def first_seats(seats: DataFrame) -> DataFrame:
    """The player in entry 1 of each game, or in its smallest entry when there is no entry 1."""
    first = F.struct((F.col("entry_idx") != 1).alias("later"), "entry_idx", "player_name")
    return (seats.groupBy("game_key").agg(F.min(first).alias("f"))
            .select("game_key", F.col("f.player_name").alias("_first")))


def active_player(marks: DataFrame, seats: DataFrame) -> DataFrame:
    """Active player per logged turn of accepted games: the last tick so far, else the first seat."""
    firsts = first_seats(seats)
    ours = marks.select("game_key", "turn_seq", "selected_player").join(firsts, "game_key")
    scanned = prefix_scan(ours, ["game_key"], "turn_seq", lasts={"_ticked": "selected_player"})
    return scanned.select("game_key", "turn_seq", F.coalesce("_ticked", "_first").alias("active_player"))


def latest_overrides(life_overrides: DataFrame) -> DataFrame:
    """One typed life per (game, turn, player): the latest entry, then the smallest value."""
    best = F.max(F.struct(F.col("ts").alias("t"), (-F.col("life").cast("long")).alias("neg")))
    return (life_overrides.groupBy("game_key", "turn_seq", "player_name").agg(best.alias("b"))
            .select("game_key", "turn_seq", "player_name", (-F.col("b.neg")).alias("override")))


def game_lengths(marks: DataFrame, cells: DataFrame, overrides: DataFrame) -> DataFrame:
    """Number of turns M of each game with any turn data (largest turn_seq of the three).

    A game whose turns are all below 1 has none.

    Games without an accepted roster are kept here; every consumer joins the lengths
    with the accepted seats, which drops them.
    """
    return (marks.select("game_key", "turn_seq")
            .unionByName(cells.select("game_key", "turn_seq"))
            .unionByName(overrides.select("game_key", "turn_seq"))
            .groupBy("game_key").agg(F.max("turn_seq").alias("turns")).where("turns >= 1"))


def life_spans(seats: DataFrame, lengths: DataFrame, taken: DataFrame, overrides: DataFrame,
               marks: DataFrame | None = None, block: int = SCAN_BLOCK) -> DataFrame:
    """Life of every seat as spans of turns, ``_first`` to ``_last``, in which it stays the same.

    Life starts at 40, a typed value replaces it and damage lowers it. It only moves in turns
    with damage or a typed value, so only those are scanned. A game's turns are cut into blocks
    of ``block``: a window scans each block on its own, and only games longer than one block
    need what the blocks before left behind (the damage since the last typed value, and that value).
    Their rows are scanned on their own for that, so the others are sorted just once.

    ``taken`` may hold several rows for a turn and target, which add up. If it has a column
    ``_copy``, rows that are equal in it count once. Repeated marks of a turn count once, too.

    With ``marks``, each block also has spans without a player: round presses so far (``_pressed``)
    and the last ticked player (``_ticked``).
    """
    blk = _block(block).alias("_blk")
    moves = [
        taken.where("turn_seq >= 1 AND target IS NOT NULL").select(
            "game_key", blk, F.col("target").alias("player_name"), F.col("turn_seq").alias("_from"), F.col("damage_taken").alias("_hit"),
            F.col("_copy") if "_copy" in taken.columns else F.lit(None).cast("bigint").alias("_copy")),
        overrides.where("turn_seq >= 1 AND player_name IS NOT NULL").select(
            "game_key", blk, "player_name", F.col("turn_seq").alias("_from"), "override"),
    ]
    lengths = stable(lengths)
    # Each block opens with a row that comes before its first turn.
    seated = seats.where("player_name IS NOT NULL").select("game_key", "player_name", "entry_idx", *[c for c in ["game_id"] if c in seats.columns])
    opening = (seated.join(lengths, "game_key")
               .withColumn("_blk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("turns") - 1) / block))))
               .withColumn("_from", (F.col("_blk") * block).cast("int")))
    if marks is not None:
        opening = opening.withColumn("player_name", F.explode(F.array("player_name", F.lit(None).cast("string"))))
        # Marks before turn 1 count in the rounds, and their last tick holds.
        moves.append(marks.select(
            "game_key", blk, F.lit(None).cast("string").alias("player_name"), F.greatest("turn_seq", F.lit(0)).alias("_from"),
            F.col("round_delta").cast("bigint").alias("_hit"), F.col("turn_seq").cast("bigint").alias("_copy"),
            F.when(F.col("selected_player").isNotNull(), F.struct("turn_seq", "selected_player")).alias("_tick")))
    rows = opening
    for moved in moves:
        rows = rows.unionByName(moved, allowMissingColumns=True)
    keys = ["game_key", "_blk", "player_name"]
    carried_along = [c for c in ["entry_idx", "turns", "game_id"] if c in rows.columns]
    tasks = _partitions(taken, *([marks] if marks is not None else []))
    scanned = _scan_blocks(rows.where("game_key IS NOT NULL").repartition(*tasks, "game_key", "_blk"), keys, carried_along, marks is not None)
    long = lookup(lengths.where(F.col("turns") > block).select("game_key"))
    ends = _scan_blocks(rows.join(long, "game_key", "left_semi").repartition("game_key", "_blk"), keys, carried_along,
                        marks is not None).where("_next IS NULL")
    before = Window.partitionBy("game_key", "player_name", *[c for c in carried_along if c != "turns"]).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce("_base", F.lit(STARTING_LIFE)) - F.col("_sum")
    # One row per block, so that the join leaves the scanned rows where they are.
    carried = (ends.withColumn("_sum", F.coalesce(F.sum("_lost").over(before), F.lit(0)))
               .withColumn("_base", F.last(F.col("_typed") + F.col("_sum"), ignorenulls=True).over(before))
               .withColumn("_earlier", F.last("_tick", ignorenulls=True).over(before))
               .groupBy("game_key", "_blk").agg(
                   F.map_from_entries(F.collect_list(F.when(F.col("player_name").isNotNull(), F.struct("player_name", start)))).alias("_starts"),
                   F.max(F.when(F.col("player_name").isNull(), F.col("_sum"))).alias("_sum"),
                   F.max(F.when(F.col("player_name").isNull(), F.col("_earlier"))).alias("_earlier")))
    if tasks:
        carried = carried.repartition(*tasks, "game_key", "_blk")
    life = F.coalesce("_typed", F.try_element_at("_starts", F.col("player_name")), F.lit(STARTING_LIFE)) - F.col("_lost")
    first = F.greatest(F.col("_from"), (F.col("_blk") * block + 1).cast("int"))
    last = F.coalesce(F.col("_next") - 1, F.least(F.col("turns"), ((F.col("_blk") + 1) * block).cast("int")))
    logged = [(F.coalesce("_sum", F.lit(0)) + F.col("_lost")).alias("_pressed"),
              F.coalesce("_tick", "_earlier")["selected_player"].alias("_ticked")] if marks is not None else []
    return (scanned.join(carried, ["game_key", "_blk"], "left").where(first <= last)
            .select(*keys, first.alias("_first"), last.alias("_last"), life.cast("bigint").alias("life"), *logged,
                    *[c for c in carried_along if c != "turns"]))


def _scan_blocks(rows: DataFrame, keys: list[str], carried_along: list[str], ticks: bool) -> DataFrame:
    """The turns in which something moves, with what their block holds up to then; rows lie by game and block."""
    tick = F.max("_tick") if ticks else F.lit(None).cast("struct<turn_seq:int,selected_player:string>")
    once = F.when(F.col("_copy").isNull(), F.sum("_hit")).otherwise(F.max("_hit"))
    others = [F.max("override").alias("override"), tick.alias("_tick"), *[F.max(c).alias(c) for c in carried_along]]
    merged = (rows.groupBy(*keys, "_from", "_copy").agg(once.alias("_hit"), *others)
              .groupBy(*keys, "_from").agg(F.coalesce(F.sum("_hit"), F.lit(0)).alias("_hit"), *others))
    order = Window.partitionBy(*keys).orderBy("_from")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    typed = F.when(F.col("override").isNotNull(), F.col("override") + F.col("_lost") - F.col("_hit"))
    return (merged.select(*keys, "_from", "_hit", "override", F.sum("_hit").over(upto).alias("_lost"),
                          F.last("_tick", ignorenulls=True).over(upto).alias("_tick"), F.lead("_from").over(order).alias("_next"),
                          *[F.first(c).over(upto).alias(c) for c in carried_along])
            .withColumn("_typed", F.last(typed, ignorenulls=True).over(upto))
            # Nobody seated under that name: the block has no opening row.
            .where("entry_idx IS NOT NULL"))


def life_totals(seats: DataFrame, lengths: DataFrame, taken: DataFrame, overrides: DataFrame,
                with_entry: bool = False, block: int = SCAN_BLOCK, with_block: bool = False) -> DataFrame:
    """Life of every seat after every turn: start at 40, a typed value replaces it, damage lowers it.

    ``with_entry`` keeps each seat's entry_idx, and ``with_block`` the block of turns by
    which the rows are dealt out.
    """
    extra = [*(["entry_idx"] if with_entry else []), *(["_blk"] if with_block else [])]
    return life_spans(seats, lengths, taken, overrides, block=block).select(
        "game_key", F.explode(F.sequence("_first", "_last")).alias("turn_seq"), "player_name", "life", *extra)


def _turn_lines(spans: DataFrame) -> DataFrame:
    """One row per turn, from life spans: the 'name life' line of all seats, and what the turn marks say if the spans have them.

    A block of a game becomes one row with a list of values per seat, which is then read turn by turn.
    """
    logged = [c for c in ["_pressed", "_ticked"] if c in spans.columns]
    text = F.concat_ws(" ", "player_name", F.col("life").cast("string")).alias("text")
    span = F.struct("_first", "_last", F.struct(text, *logged).alias("v"))
    values = F.flatten(F.transform(F.sort_array(F.collect_list(span)), lambda s: F.array_repeat(s["v"], s["_last"] - s["_first"] + 1)))
    kept = [c for c in ["entry_idx", "game_id"] if c in spans.columns]
    seats = spans.groupBy("game_key", "_blk", "player_name").agg(
        values.alias("_values"), F.min("_first").alias("_start"), *[F.max(c).alias(c) for c in kept])
    seat = F.when(F.col("player_name").isNotNull(), F.struct("entry_idx", "player_name", "_values"))
    blocks = seats.groupBy("game_key", "_blk").agg(
        F.sort_array(F.collect_list(seat)).alias("_seats"), F.min("_start").alias("_start"),
        F.first(F.when(F.col("player_name").isNull(), F.col("_values")), ignorenulls=True).alias("_marks"),
        *[F.max(c).alias(c) for c in kept if c != "entry_idx"])
    first = F.coalesce(F.get(F.filter("_seats", lambda s: s["entry_idx"] == 1), F.lit(0)), F.col("_seats")[0])["player_name"]

    def line(at: F.Column) -> F.Column:
        texts = F.transform("_seats", lambda s: F.get(s["_values"], at)["text"])
        return F.struct((F.col("_start") + at).alias("turn_seq"), F.array_join(texts, ", ").alias("summary"),
                        *[F.get("_marks", at)[c].alias(c) for c in logged])

    games = ["game_key", *[c for c in kept if c != "entry_idx"]]
    turns = F.transform(F.sequence(F.lit(0), F.size(F.col("_seats")[0]["_values"]) - 1), line)
    return (blocks.select(*games, first.alias("_first_seat"), F.explode(turns).alias("_turn"))
            .select(*games, "_first_seat", "_turn.*"))


def turn_summaries(life: DataFrame, seats: DataFrame) -> DataFrame:
    """One line per turn: 'name life' for each seat in entry order, joined by ', '.

    ``life`` holds a row per seat and turn, or the spans of ``life_spans``. A turn's line
    holds one entry per seat of that game, so it is bounded by the size of the table.
    """
    if "_first" in life.columns:
        return _turn_lines(life).select("game_key", "turn_seq", "summary")
    entries = (life if "entry_idx" in life.columns
               else life.join(seats.select("game_key", "player_name", "entry_idx"), ["game_key", "player_name"]))
    parts = F.array_sort(F.collect_list(F.struct(
        "entry_idx", F.concat_ws(" ", "player_name", F.col("life").cast("string")).alias("t"))))
    return (entries.groupBy("game_key", "turn_seq").agg(parts.alias("p"))
            .select("game_key", "turn_seq", F.array_join(F.col("p.t"), ", ").alias("summary")))


def _tables(seats: DataFrame, lengths: DataFrame) -> DataFrame:
    """The seats of each game in entry order, once per block of its turns."""
    seated = seats.where("player_name IS NOT NULL").groupBy("game_key").agg(
        F.array_sort(F.collect_list(F.struct("entry_idx", "player_name"))).alias("_seats"))
    last = F.floor((F.coalesce("turns", F.lit(1)) - 1) / SCAN_BLOCK)
    return seated.join(lengths, "game_key", "left").select(
        "game_key", "_seats", "turns", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("_blk"))


def seated_cells(cells: DataFrame, seats: DataFrame, lengths: DataFrame) -> DataFrame:
    """Cell sums per (game, turn, source, target) where both players are seated in the game.

    ``cells`` come with their block of turns, and only the seats move to meet them.
    """
    sums = cells.groupBy("game_key", "_blk", "turn_seq", "source", "target").agg(
        F.sum(F.coalesce("amount", F.lit(0))).cast("bigint").alias("amount"))

    def entry(name: str) -> F.Column:
        return F.get(F.filter("_seats", lambda s: s["player_name"] == F.col(name)), F.lit(0))["entry_idx"].alias(f"{name}_entry")

    return (sums.join(_tables(seats, lengths), ["game_key", "_blk"]).select(*sums.columns, entry("source"), entry("target"))
            .where("source_entry IS NOT NULL AND target_entry IS NOT NULL"))


def damage_matrix(seated: DataFrame, seats: DataFrame, lengths: DataFrame) -> DataFrame:
    """The turn screen's grid: a row per (game, turn, source seat), a cell per target seat.

    The sums of a block of turns meet the game's seats in one row, which is then spread
    over turns and sources, so tables of any size work (``pivot`` would need one fixed
    set of columns).
    """
    hits = (seated.where("turn_seq >= 1").groupBy("game_key", "_blk", "turn_seq")
            .agg(F.collect_list(F.struct("source_entry", "target_entry", "amount")).alias("_hits"))
            .groupBy("game_key", "_blk").agg(F.map_from_entries(F.collect_list(F.struct("turn_seq", "_hits"))).alias("_turns")))
    first = F.col("_blk") * SCAN_BLOCK + 1
    turns = (_tables(seats, lengths).where("turns >= 1").join(hits, ["game_key", "_blk"], "left")
             .select("game_key", "_seats", "_turns", F.explode(F.sequence(
                 first.cast("int"), F.least(F.col("turns"), first + SCAN_BLOCK - 1).cast("int"))).alias("turn_seq"))
             .select("game_key", "turn_seq", "_seats", F.try_element_at("_turns", F.col("turn_seq")).alias("_hits")))
    rows = turns.select("*", F.explode("_seats").alias("_source"))
    own = F.filter("_hits", lambda h: h["source_entry"] == F.col("_source.entry_idx"))
    grid = F.transform("_seats", lambda s: F.get(F.filter("_own", lambda h: h["target_entry"] == s["entry_idx"]), F.lit(0))["amount"])
    return rows.withColumn("_own", own).select(
        "game_key", "turn_seq", F.col("_source.player_name").alias("source"), F.col("_source.entry_idx").alias("source_entry"),
        grid.cast("array<bigint>").alias("cells"))


def damage_matrix_long(matrix: DataFrame, seats: DataFrame) -> DataFrame:
    """Wide grid back to one row per non-empty cell; empty cells go before the rows meet the seats."""
    order = (seats.groupBy("game_key")
             .agg(F.array_sort(F.collect_list(F.struct("entry_idx", "player_name"))).alias("_seats")))
    filled = (matrix.select("game_key", "turn_seq", "source", F.posexplode("cells").alias("_at", "amount"))
              .where(F.col("amount").isNotNull()))
    return filled.join(order, "game_key").select(
        "game_key", "turn_seq", "source", F.get("_seats", F.col("_at"))["player_name"].alias("target"), "amount")


def game_damage_totals(cells: DataFrame, seats: DataFrame) -> DataFrame:
    """Damage each seated player dealt and took over the game (self-damage in both)."""
    amount, none = F.coalesce("amount", F.lit(0)).cast("bigint"), F.lit(0).cast("bigint")
    # Both sides of a cell from one reading, so that the cells move once.
    sides = F.array(F.struct(F.col("source").alias("player_name"), amount.alias("_d"), none.alias("_t")),
                    F.struct(F.col("target").alias("player_name"), none.alias("_d"), amount.alias("_t")))
    sums = (cells.select("game_key", F.inline(sides)).groupBy("game_key", "player_name")
            .agg(F.sum("_d").alias("_d"), F.sum("_t").alias("_t")))
    out = seats.select("game_key", "player_name").join(sums, ["game_key", "player_name"], "left")
    return out.select("game_key", "player_name", F.coalesce("_d", F.lit(0)).cast("bigint").alias("dealt"),
                      F.coalesce("_t", F.lit(0)).cast("bigint").alias("taken"))


def damage_between_players(seated: DataFrame) -> DataFrame:
    """Damage each player dealt to each other player, over games where both were seated.

    Per-game sums are formed first, so a busy pair of players is pre-aggregated
    before the shuffle on (source, target).
    """
    per_game = (seated.where(F.col("source") != F.col("target"))
                .groupBy("source", "target", "game_key").agg(F.sum("amount").alias("_a")))
    return per_game.groupBy("source", "target").agg(
        F.sum("_a").cast("bigint").alias("damage"), F.count(F.lit(1)).alias("games"))


def top_damage_dealers(cells: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sources with at least ``min_share`` of all damage cells, with exact counts.

    Counting per source is an aggregate with map-side combining, so a source holding a
    large share of all cells costs no more than any other; the total is a scalar
    subquery evaluated once.
    """
    per = cells.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    total = cells.agg(F.count(F.lit(1))).scalar()
    return (per.withColumn("share", F.col("rows") / total)
            .where(F.col("share") >= F.lit(min_share))
            .select("source", "rows", "share"))


def turn_log(seats: DataFrame, lengths: DataFrame, taken: DataFrame, overrides: DataFrame,
             marks: DataFrame) -> DataFrame:
    """The turn log of every game in ``seats`` (which carry game ids): round, active player
    and the life line after each turn 1..M.

    A turn without its own mark still counts every earlier press and keeps the last earlier tick.
    """
    lines = _turn_lines(life_spans(seats, lengths, taken, overrides, marks))
    return lines.select("game_id", "game_key", "turn_seq", (F.lit(1) + F.col("_pressed")).cast("int").alias("round"),
                        F.coalesce("_ticked", "_first_seat").alias("player_turn"), F.col("summary").alias("turn_events"))


def comeback_rate(life: DataFrame, outcomes: DataFrame) -> DataFrame:
    """How often a player who was lowest in life at some turn still won the game.

    A seat is trailing at a turn when its life equals the turn's lowest (ties all
    trail). Per player over finished games: games in which they trailed at least once,
    comebacks (those they won) and the comeback rate. The lowest life of a turn is a
    window over that turn's seats, so it never holds more than one table.
    """
    turn = Window.partitionBy(*_with_block(life, "game_key", "turn_seq"))
    trailed = (life.withColumn("_low", F.col("life") == F.min("life").over(turn))
               .groupBy("game_key", "player_name").agg(F.max("_low").alias("_trailed"))
               .where(F.col("_trailed")))
    fin = outcomes.where(F.col("finished")).select("game_key", "player_name", "won")
    agg = (fin.join(trailed, ["game_key", "player_name"])
           .groupBy("player_name").agg(F.count(F.lit(1)).alias("games_trailing"),
                                       F.count_if("won").alias("comebacks")))
    return agg.withColumn("comeback_rate", F.col("comebacks") * 100.0 / F.col("games_trailing"))


def turn_pace(active: DataFrame, turn_marks: DataFrame) -> DataFrame:
    """How long each active player's turns take, from the end of the turn before to its own end.

    A turn without a logged turn just before it has no length, and lengths of 0 or less
    are left out. Neighbours meet in a join on (game, turn), so a long game is no single task.
    """
    ends = turn_marks.groupBy("game_key", "turn_seq").agg(F.unix_micros(F.max("ts")).alias("_end"))
    before = ends.select("game_key", (F.col("turn_seq") + 1).alias("turn_seq"), F.col("_end").alias("_start"))
    length = (F.col("_end") - F.col("_start")).alias("_length")
    turns = (ends.join(before, ["game_key", "turn_seq"]).join(active, ["game_key", "turn_seq"])
             .select("active_player", length).where("_length > 0"))
    return turns.groupBy(F.col("active_player").alias("player_name")).agg(
        F.count(F.lit(1)).alias("turns"), (F.avg("_length") / 1e6).alias("avg_seconds"),
        (F.max("_length") / 1e6).alias("longest_seconds"))


def knockouts(life: DataFrame, seated: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The first turn that left each player without life, and the opponent who dealt most to them in it.

    Healing, self-damage and typed life totals knock nobody out: ``knocked_out_by`` is null
    when no other seated player has a positive sum. Ties go to the smallest name.
    """
    first = (life.where("life <= 0").groupBy("game_key", "player_name")
             .agg(F.min(F.struct("turn_seq", "life")).alias("f"))
             .select("game_key", "player_name", "f.turn_seq", "f.life"))
    hits = seated.where("source <> target AND amount > 0").select(
        "game_key", "turn_seq", F.col("target").alias("player_name"), F.struct((-F.col("amount")).alias("a"), "source").alias("hit"))
    hardest = (first.join(hits, ["game_key", "turn_seq", "player_name"], "left")
               .groupBy("game_key", "player_name", "turn_seq", "life").agg(F.min("hit").alias("h")))
    return (hardest.join(outcomes.select("game_key", "player_name", "won"), ["game_key", "player_name"])
            .select("game_key", "player_name", "turn_seq", "life", F.col("h.source").alias("knocked_out_by"), "won"))


def game_recaps(results: DataFrame, seats: DataFrame, turn_marks: DataFrame, totals: DataFrame,
                life: DataFrame) -> DataFrame:
    """One report per result: table size, playing time, damage, hardest hitter and how close it was.

    ``seconds`` is null without turn marks, the life columns are null without turns, and
    ``top_dealer`` is null when nobody dealt damage. The life grid shrinks to one row per
    seat before it meets the results.
    """
    games = seats.groupBy("game_key").agg(F.max("game_date").alias("game_date"), F.count(F.lit(1)).cast("int").alias("pod_size"))
    times = turn_marks.groupBy("game_key").agg(
        F.floor((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / 1000000).alias("seconds"))
    dealer = F.when(F.col("dealt") > 0, F.struct((-F.col("dealt")).alias("d"), "player_name"))
    damage = totals.groupBy("game_key").agg(F.sum("taken").alias("damage"), F.min(dealer).alias("_top"))
    ends = (life.groupBy("game_key", "player_name")
            .agg(F.max(F.struct("turn_seq", "life")).alias("_last"), F.min("life").alias("_low"))
            .join(results.select("game_key", "winner"), "game_key"))
    won = F.col("player_name") == F.col("winner")
    close = ends.groupBy("game_key").agg(
        F.max(F.when(won, F.col("_last.life"))).alias("winner_life"), F.max(F.when(won, F.col("_low"))).alias("winner_low"),
        F.count_if(F.col("_last.life") > 0).cast("int").alias("alive"))
    return (results.join(games, "game_key").join(damage, "game_key")
            .join(times, "game_key", "left").join(close, "game_key", "left")
            .select("game_id", "game_key", "game_date", "pod_size", "winner", "deck_name", "turns", "seconds", "damage",
                    F.col("_top.player_name").alias("top_dealer"), "winner_life", "winner_low", "alive"))
