"""Independent DuckDB SQL stating what each job returns, used by the tests as an oracle.

Each constant is one complete query over views named like the input tables
(``rosters``, ``damage``, ...). The shared steps (accepted seats, game ids, winners,
results) are written once as common table expressions and prefixed to the queries
that need them. The SQL is written from the job descriptions, not from the Spark
plans, so a disagreement points at a real difference.
"""

# Unicode white space at either end of a value (RE2 syntax).
_WS = r"'^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$'"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, {_WS}, '', 'g')"


def _norm(expr: str) -> str:
    s = _strip(expr)
    return f"(upper(substr({s}, 1, 1)) || lower(substr({s}, 2)))"


def _int(expr: str) -> str:
    s = _strip(expr)
    return f"(case when regexp_full_match({s}, '[+-]?[0-9]+') then try_cast({s} as integer) end)"


_ROSTER_CTES = f"""
norm_rows as (
  select game_key, game_date, entry_idx, submitted_at,
         {_norm('player')} as player_name,
         nullif({_norm('deck')}, '') as deck_name,
         {_strip('pos')} as pos_text
  from rosters),
latest_rows as (
  select *, max(submitted_at) over (partition by game_key, entry_idx) as newest from norm_rows),
seat_rows as (
  select game_key, entry_idx, max(game_date) as game_date,
         count(distinct {{'p': player_name, 'd': deck_name, 'x': pos_text}}) as versions,
         min(player_name) as player_name, min(deck_name) as deck_name, min(pos_text) as pos_text
  from latest_rows where submitted_at = newest group by game_key, entry_idx),
game_checks as (
  select game_key, count(*) as seats, max(game_date) as game_date,
         case when max(versions) > 1 then 'conflict'
              when bool_or(player_name = '') then 'blank_player'
              when count(distinct player_name) < count(*) then 'repeated_player'
              when bool_or({_int('pos_text')} is null) then 'bad_position' end as reason
  from seat_rows group by game_key),
accepted as (
  select s.game_key, g.game_date, s.entry_idx, s.player_name, s.deck_name,
         {_int('s.pos_text')} as order_position
  from seat_rows s join game_checks g using (game_key) where g.reason is null),
game_ids as (
  select game_key, game_date, row_number() over (order by game_date, game_key) - 1 as game_id
  from (select distinct game_key, game_date from accepted)),
seats as (select a.*, i.game_id from accepted a join game_ids i using (game_key, game_date))"""

_RESULT_CTES = _ROSTER_CTES + """,
fin as (
  select game_key, entry_idx, finish_place from (
    select *, row_number() over (partition by game_key, entry_idx
                                 order by entered_at desc, finish_place asc nulls last) as rn
    from finishes) where rn = 1),
placed as (select s.*, f.finish_place from seats s left join fin f using (game_key, entry_idx)),
winners as (
  select game_id, game_key, entry_idx, player_name, deck_name, order_position from (
    select *, row_number() over (partition by game_key order by entry_idx desc) as rn
    from placed where finish_place = 1) where rn = 1),
forms as (
  select game_key, turns, coalesce(ended_on, cast(timezone('UTC', ended_at) as date)) as date,
         """ + _strip("win_con") + """ as win_con, """ + _strip("win_details") + """ as win_details from (
    select *, row_number() over (partition by game_key order by ended_at desc, win_con desc nulls last,
                                 win_details desc nulls last, turns desc nulls last) as rn
    from game_ends) where rn = 1),
results as (
  select w.game_id, w.game_key, w.player_name as winner, w.deck_name, w.order_position as position,
         'Commander' as style, f.turns, f.date, f.win_con, f.win_details
  from winners w left join forms f using (game_key)),
outcomes as (
  select p.*, w.game_key is not null as finished, coalesce(w.entry_idx = p.entry_idx, false) as won
  from seats p left join winners w using (game_key)),
result_count as (select count(*) as r from winners)"""

_LEDGER_ONLY = """,
cells as (select distinct on (cell_id) * from damage),
taken as (select game_key, turn_seq, target, sum(coalesce(amount, 0)) as damage_taken
          from cells group by all),
marks as (select distinct on (game_key, turn_seq) game_key, turn_seq, round_delta, selected_player
          from turn_marks),
ovr as (
  select game_key, turn_seq, player_name, life from (
    select *, row_number() over (partition by game_key, turn_seq, player_name order by ts desc, life asc) rn
    from life_overrides) where rn = 1),
lengths as (
  select game_key, max(turn_seq) as turns from (
    select game_key, turn_seq from turn_marks union all select game_key, turn_seq from damage
    union all select game_key, turn_seq from life_overrides)
  where game_key in (select game_key from accepted) group by game_key),
grid as (
  select a.game_key, a.player_name, a.entry_idx, t.turn_seq
  from accepted a join lengths l using (game_key), range(1, l.turns + 1) t(turn_seq)),
filled as (
  select g.*, coalesce(t.damage_taken, 0) as hit, o.life as ov,
         count(o.life) over (partition by g.game_key, g.player_name order by g.turn_seq) as seg
  from grid g left join taken t on t.game_key = g.game_key and t.turn_seq = g.turn_seq and t.target = g.player_name
              left join ovr o on o.game_key = g.game_key and o.turn_seq = g.turn_seq and o.player_name = g.player_name),
life as (
  select game_key, turn_seq, player_name, entry_idx,
         coalesce(max(ov) over (partition by game_key, player_name, seg), 40)
           - sum(hit) over (partition by game_key, player_name, seg order by turn_seq) as life
  from filled)"""
_LEDGER_CTES = _ROSTER_CTES + _LEDGER_ONLY

ACCEPTED_SEATS = "with " + _ROSTER_CTES + """
select game_key, game_date, entry_idx, player_name, deck_name, order_position from accepted"""

REJECTED_GAMES = "with " + _ROSTER_CTES + """
select game_key, reason, cast(seats as integer) as seats from game_checks where reason is not null"""

NORMALIZED_ROSTER_ROWS = f"""
select game_key, entry_idx, submitted_at, {_norm('player')} as player_name,
       nullif({_norm('deck')}, '') as deck_name, {_int('pos')} as position
from rosters"""

GAME_IDS = "with " + _ROSTER_CTES + "\nselect game_key, game_date, game_id from game_ids"

HIGHEST_GAME_ID = "with " + _ROSTER_CTES + "\nselect max(game_id) as game_id from game_ids"

NAME_SPELLINGS = f"""
select {_norm('player')} as player_name, count(distinct player) as spellings, count(*) as rows
from rosters where {_norm('player')} <> '' group by 1"""

WINNING_SEATS = "with " + _RESULT_CTES + "\nselect * from winners"

RESULTS = "with " + _RESULT_CTES + "\nselect * from results"

WINNERS_BY_GAME = "with " + _RESULT_CTES + "\nselect game_id, winner from results"

WINNER_TURNS = "with " + _RESULT_CTES + "\nselect game_id, winner, turns from results"

RESULT_VOCABULARY_FLAGS = "with " + _RESULT_CTES + """
select game_id, win_con,
       coalesce(upper(win_con) in ('COMBAT', 'BURN', 'MILL', 'CONCEDE', 'ALT'), false) as win_con_known,
       win_details,
       coalesce(upper(win_details) in ('GREG', 'COMBO', 'OVERRUN', 'COMMANDER', 'DRAIN', 'ARISTOCRATS',
                                       'FIREBALL', 'PAPER_CUTS', 'STANDARD'), false) as win_details_known
from results"""

WINS_BY_CONDITION = "with " + _RESULT_CTES + """
select winner, case when upper(win_con) in ('COMBAT', 'BURN', 'MILL', 'CONCEDE', 'ALT') then upper(win_con)
                    else 'OTHER' end as condition, count(*) as results
from results group by all"""

WINNER_TEXT_BY_DAY = "with " + _RESULT_CTES + """
select date, string_agg(winner || chr(10), '' order by game_id) as winners, count(*) as results
from results group by date"""

UNFINISHED_GAMES = "with " + _RESULT_CTES + """
select game_id, game_key, bool_or(finish_place is not null) as has_places
from placed where game_key not in (select game_key from winners) group by game_id, game_key"""

TIED_FIRST_PLACES = "with " + _RESULT_CTES + """
select p.game_key, cast(count(*) as integer) as tied, any_value(w.player_name) as winner
from placed p join winners w using (game_key) where p.finish_place = 1
group by p.game_key having count(*) >= 2"""

GAMES_BY_TABLE_SIZE = "with " + _RESULT_CTES + """,
sizes as (select game_key, cast(count(*) as integer) as pod_size from accepted group by game_key)
select pod_size, count(*) as games, count(w.game_key) as finished
from sizes left join winners w using (game_key) group by pod_size"""

LONGEST_RESULTS = "with " + _RESULT_CTES + """
select cast(row_number() over (order by turns desc, game_id) as integer) as rank, game_id, winner, turns
from results where turns is not null order by turns desc, game_id limit 100"""

TURN_COUNT_COMPARISON = "with " + _RESULT_CTES + """,
marks as (select distinct on (game_key, turn_seq) game_key, turn_seq, round_delta from turn_marks),
rounds as (select game_key, turn_seq,
                  1 + sum(round_delta) over (partition by game_key order by turn_seq) as round from marks),
last as (select game_key, arg_max(round, turn_seq) as last_round, count(*) as logged_turns
         from rounds group by game_key)
select r.game_key, r.turns as declared_turns, cast(l.last_round as integer) as last_round,
       cast(coalesce(l.logged_turns, 0) as integer) as logged_turns,
       coalesce(r.turns = l.last_round, false) as matches
from results r left join last l using (game_key)"""

ORPHAN_ROWS = "with " + _ROSTER_CTES + """,
ok as (select distinct game_key from accepted),
counted as (
  select 'damage' as source_table, game_key, count(*) as rows from damage group by game_key
  union all select 'turn_marks', game_key, count(*) from turn_marks group by game_key
  union all select 'life_overrides', game_key, count(*) from life_overrides group by game_key
  union all select 'finishes', game_key, count(*) from finishes group by game_key
  union all select 'game_ends', game_key, count(*) from game_ends group by game_key)
select * from counted where game_key not in (select game_key from ok)"""

PLAYER_WIN_RATES = "with " + _RESULT_CTES + """
select player_name, count(*) as games, count(*) filter (where won) as wins,
       100.0 * count(*) filter (where won) / count(*) as win_rate
from outcomes group by player_name"""

DECK_WIN_RATES = "with " + _RESULT_CTES + """
select deck_name, player_name as owner, count(*) as games, count(*) filter (where won) as wins,
       100.0 * count(*) filter (where won) / count(*) as win_rate
from outcomes where deck_name is not null group by deck_name, player_name"""

DECK_MEAN_WINNING_TURNS = "with " + _RESULT_CTES + """
select o.deck_name, o.player_name as owner,
       coalesce(avg(case when o.won then f.turns end), 0.0) as turn_win_ave
from outcomes o left join forms f using (game_key)
where o.deck_name is not null group by o.deck_name, o.player_name"""

PLAYER_ATTENDANCE = "with " + _RESULT_CTES + """
select player_name, count(*) as games,
       case when (select r from result_count) = 0 then 0.0
            else count(*) / (select r from result_count) * 100 end as attendance_pct
from seats group by player_name"""

DECK_ATTENDANCE = "with " + _RESULT_CTES + """
select deck_name, player_name as owner, count(*) as games,
       case when (select r from result_count) = 0 then 0.0
            else count(*) / (select r from result_count) * 100 end as attendance_pct
from seats where deck_name is not null group by deck_name, player_name"""

STANDINGS = "with " + _RESULT_CTES + """
select player_name, count(*) as games, count(*) filter (where won) as wins,
       100.0 * count(*) filter (where won) / count(*) as win_rate,
       case when (select r from result_count) = 0 then 0.0
            else count(*) / (select r from result_count) * 100 end as attendance_pct
from outcomes group by player_name"""

ATTENDANCE_AT_REGISTRATION = "with " + _RESULT_CTES + """,
per_game as (select i.game_id, (w.game_key is not null)::int as won from game_ids i left join winners w using (game_key)),
prior as (select game_id, coalesce(sum(won) over (order by game_id rows between unbounded preceding and 1 preceding), 0) as prior
          from per_game),
ranked as (
  select s.*, row_number() over (partition by player_name order by game_id) - 1 as pg,
         row_number() over (partition by deck_name, player_name order by game_id) - 1 as dg from seats s)
select r.game_id, r.player_name, r.deck_name,
       case when p.prior = 0 then 0.0 else r.pg / p.prior * 100 end as player_pct,
       case when r.deck_name is null then null when p.prior = 0 then 0.0 else r.dg / p.prior * 100 end as deck_pct
from ranked r join prior p using (game_id)"""

MERGED_PLAYERS = "with " + _RESULT_CTES + """,
k as (select player_name as name, count(*) as k from accepted group by 1),
book as (select name, max(games) as bg, arg_max(win_rate, (games, win_rate)) as bw from player_book group by name)
select name,
       case when coalesce(k.k, 0) > 0 then
            case when (select r from result_count) = 0 then 0.0
                 else (coalesce(bg, 0) + k.k - 1) / (select r from result_count) * 100 end
            else bw end as win_rate,
       coalesce(bg, 0) + coalesce(k.k, 0) as games
from book full join k using (name)"""

MERGED_DECKS = "with " + _RESULT_CTES + """,
k as (select deck_name as name, player_name as owner, count(*) as k from accepted where deck_name is not null group by 1, 2),
ave as (select o.deck_name as name, o.player_name as owner, coalesce(avg(case when o.won then f.turns end), 0.0) as a
        from outcomes o left join forms f using (game_key) where o.deck_name is not null group by 1, 2),
book as (select name, owner, max(games) as bg, arg_max(win_rate, (games, win_rate)) as bw,
                arg_max(turn_win_ave, (games, win_rate)) as bt from deck_book group by name, owner)
select name, owner,
       case when coalesce(k.k, 0) > 0 then
            case when (select r from result_count) = 0 then 0.0
                 else (coalesce(bg, 0) + k.k - 1) / (select r from result_count) * 100 end
            else bw end as win_rate,
       case when coalesce(k.k, 0) > 0 then ave.a else bt end as turn_win_ave,
       coalesce(bg, 0) + coalesce(k.k, 0) as games
from book full join k using (name, owner) left join ave using (name, owner)"""

APPENDED_PLAYERS = "with " + _ROSTER_CTES + """
select name, win_rate, games from player_book
union all
select distinct player_name, 0.0, 1 from accepted where player_name not in (select name from player_book)"""

APPENDED_DECKS = "with " + _ROSTER_CTES + """
select name, owner, win_rate, turn_win_ave, games from deck_book
union all
select distinct deck_name, player_name, 0.0, 0.0, 1 from accepted a
where deck_name is not null
  and not exists (select 1 from deck_book b where b.name = a.deck_name and b.owner = a.player_name)"""

KNOWN_PLAYERS = "with " + _ROSTER_CTES + """
select name from player_book union select player_name from accepted"""

KNOWN_DECKS = "with " + _ROSTER_CTES + """
select name, owner from deck_book union select deck_name, player_name from accepted where deck_name is not null"""

MONTHLY_STANDINGS = "with " + _RESULT_CTES + """
select player_name, date_trunc('month', game_date)::date as month, count(*) as games,
       count(*) filter (where won) as wins, 100.0 * count(*) filter (where won) / count(*) as win_rate
from outcomes group by all"""

DECK_SHARE_BY_MONTH = "with " + _ROSTER_CTES + """,
per as (select date_trunc('month', game_date)::date as month, deck_name, count(*) as seats
        from accepted where deck_name is not null group by all)
select month, deck_name, seats, seats / sum(seats) over (partition by month) as share from per"""

MOST_PLAYED_DECKS = "with " + _ROSTER_CTES + """,
per as (select player_name, deck_name, count(*) as seats from accepted where deck_name is not null group by all)
select player_name, deck_name, seats from (
  select *, row_number() over (partition by player_name order by seats desc, deck_name) as rn from per) where rn = 1"""

WIN_STREAKS = "with " + _RESULT_CTES + """,
streak_rows as (select player_name, game_id, won,
               sum((not won)::int) over (partition by player_name order by game_id) as run
        from outcomes where finished),
runs as (select player_name, run, count(*) as len from streak_rows where won group by all),
last as (select player_name, arg_max(run, game_id) as run, arg_max(won, game_id) as won from streak_rows group by 1)
select p.player_name, cast(coalesce(max(r.len), 0) as integer) as longest_streak,
       cast(coalesce(max(case when l.won and r.run = l.run then r.len end), 0) as integer) as current_streak
from (select distinct player_name from seats) p left join runs r using (player_name)
     left join last l using (player_name)
group by p.player_name"""

RECENT_FORM = "with " + _RESULT_CTES + """,
recent as (select * from (select *, row_number() over (partition by player_name order by game_id desc) as rn
                          from outcomes where finished) where rn <= 20),
agg as (select player_name, count(*) as g, count(*) filter (where won) as w from recent group by 1)
select p.player_name, cast(coalesce(g, 0) as integer) as games, cast(coalesce(w, 0) as integer) as wins,
       case when coalesce(g, 0) = 0 then null else 100.0 * w / g end as win_rate
from (select distinct player_name from seats) p left join agg using (player_name)"""

_POD_CTES = _RESULT_CTES + """,
pods as (select game_key, list_sort(list(player_name)) as pod, count(*) as pod_size from accepted group by game_key),
pod_rates as (
  select o.player_name, p.pod, count(*) as games, count(*) filter (where o.won) as wins,
         100.0 * count(*) filter (where o.won) / count(*) as win_rate
  from outcomes o join pods p using (game_key) group by o.player_name, p.pod)"""

POD_WIN_RATES = "with " + _POD_CTES + "\nselect * from pod_rates"

HEAD_TO_HEAD = "with " + _POD_CTES + """,
shared as (
  select a.player_name, b.player_name as opponent, a.game_key, a.won, p.pod
  from outcomes a join outcomes b on a.game_key = b.game_key and a.player_name <> b.player_name
  join pods p on p.game_key = a.game_key)
select player_name, opponent, count(*) filter (where won) as wins, count(*) as shared_games,
       count(distinct pod) filter (where won) as pods_won, count(distinct pod) as shared_pods
from shared group by player_name, opponent"""

WIN_RATE_BY_SEAT_POSITION = "with " + _POD_CTES + """
select p.pod_size::int as pod_size, o.order_position, count(*) as games, count(*) filter (where o.won) as wins,
       100.0 * count(*) filter (where o.won) / count(*) as win_rate
from outcomes o join pods p using (game_key) where o.finished group by all"""

DECK_HEAD_TO_HEAD = "with " + _RESULT_CTES + """,
fdecks as (select * from outcomes where finished and deck_name is not null)
select a.deck_name, b.deck_name as opponent_deck, count(*) as meetings, count(*) filter (where a.won) as wins,
       100.0 * count(*) filter (where a.won) / count(*) as win_rate
from fdecks a join fdecks b on a.game_key = b.game_key and a.entry_idx <> b.entry_idx group by all"""

OPPONENT_COUNTS = "with " + _ROSTER_CTES + """
select a.player_name, count(distinct b.player_name) filter (where b.player_name <> a.player_name) as opponents
from accepted a join accepted b using (game_key) group by a.player_name"""

PLAYERS_BY_MONTH = "with " + _ROSTER_CTES + """
select date_trunc('month', game_date)::date as month, count(distinct player_name) as players
from accepted group by 1"""

CELLS = "select distinct on (cell_id) cell_id, game_key, turn_seq, source, target, amount, ts from damage"

DAMAGE_TAKEN = """
with cells as (select distinct on (cell_id) * from damage)
select game_key, turn_seq, target, sum(coalesce(amount, 0)) as damage_taken from cells group by all"""

BIGGEST_HITS = """
with cells as (select distinct on (cell_id) * from damage),
t as (select game_key, turn_seq, target, sum(coalesce(amount, 0)) as damage_taken from cells group by all)
select cast(row_number() over (order by damage_taken desc, game_key, turn_seq, target) as integer) as rank,
       game_key, turn_seq, target, damage_taken
from t order by damage_taken desc, game_key, turn_seq, target limit 100"""

ROUND_COUNTER = """
with marks as (select distinct on (game_key, turn_seq) game_key, turn_seq, round_delta from turn_marks)
select game_key, turn_seq, cast(1 + sum(round_delta) over (partition by game_key order by turn_seq) as integer) as round
from marks"""

ACTIVE_PLAYERS = "with " + _ROSTER_CTES + """,
marks as (select distinct on (game_key, turn_seq) game_key, turn_seq, selected_player from turn_marks
          where game_key in (select game_key from accepted)),
firsts as (select game_key, arg_min(player_name, entry_idx) as first from accepted group by 1)
select m.game_key, m.turn_seq,
       coalesce(last_value(m.selected_player ignore nulls) over (partition by m.game_key order by m.turn_seq
                rows between unbounded preceding and current row), f.first) as active_player
from marks m join firsts f using (game_key)"""

LIFE_TOTALS = "with " + _LEDGER_CTES + "\nselect game_key, turn_seq, player_name, life from life"

TURN_LINES = "with " + _LEDGER_CTES + """
select game_key, turn_seq, string_agg(player_name || ' ' || life, ', ' order by entry_idx) as summary
from life group by game_key, turn_seq"""

TURN_LOG = "with " + _LEDGER_CTES + """,
turns as (select distinct game_key, turn_seq from life),
firsts as (select game_key, arg_min(player_name, entry_idx) as first from accepted group by 1),
marked as (
  select t.game_key, t.turn_seq,
         1 + coalesce(sum(m.round_delta) over w, 0) as round,
         coalesce(last_value(m.selected_player ignore nulls) over w, f.first) as player_turn
  from turns t left join marks m using (game_key, turn_seq) join firsts f using (game_key)
  window w as (partition by t.game_key order by t.turn_seq rows between unbounded preceding and current row)),
lines as (select game_key, turn_seq, string_agg(player_name || ' ' || life, ', ' order by entry_idx) as summary
          from life group by game_key, turn_seq)
select i.game_id, m.game_key, m.turn_seq, cast(m.round as integer) as round, m.player_turn,
       l.summary as turn_events
from marked m join lines l using (game_key, turn_seq) join game_ids i using (game_key)"""

_SEATED_SUMS_CTE = """,
sums as (
  select c.game_key, c.turn_seq, c.source, c.target, sum(coalesce(c.amount, 0)) as amount
  from cells c join accepted s on s.game_key = c.game_key and s.player_name = c.source
               join accepted t on t.game_key = c.game_key and t.player_name = c.target
  group by all)"""

DAMAGE_GRID = "with " + _LEDGER_CTES + _SEATED_SUMS_CTE + """,
g as (select distinct game_key, turn_seq from grid),
cellgrid as (
  select g.game_key, g.turn_seq, src.player_name as source, src.entry_idx as source_entry,
         tgt.entry_idx as target_entry, s.amount
  from g join accepted src using (game_key) join accepted tgt using (game_key)
  left join sums s on s.game_key = g.game_key and s.turn_seq = g.turn_seq
                  and s.source = src.player_name and s.target = tgt.player_name)
select game_key, turn_seq, source, source_entry, list(amount order by target_entry) as cells
from cellgrid group by all"""

DAMAGE_GRID_CELLS = "with " + _LEDGER_CTES + _SEATED_SUMS_CTE + """
select s.game_key, s.turn_seq, s.source, s.target, s.amount from sums s
where (s.game_key, s.turn_seq) in (select game_key, turn_seq from grid)"""

DAMAGE_PER_SEAT = "with " + _ROSTER_CTES + """,
cells as (select distinct on (cell_id) * from damage),
dealt as (select game_key, source as player_name, sum(coalesce(amount, 0)) as d from cells group by all),
took as (select game_key, target as player_name, sum(coalesce(amount, 0)) as t from cells group by all)
select a.game_key, a.player_name, coalesce(d, 0) as dealt, coalesce(t, 0) as taken
from accepted a left join dealt using (game_key, player_name) left join took using (game_key, player_name)"""

DAMAGE_BETWEEN_PLAYERS = "with " + _ROSTER_CTES + """,
cells as (select distinct on (cell_id) * from damage)
select c.source, c.target, sum(coalesce(c.amount, 0)) as damage, count(distinct c.game_key) as games
from cells c join accepted s on s.game_key = c.game_key and s.player_name = c.source
             join accepted t on t.game_key = c.game_key and t.player_name = c.target
where c.source <> c.target group by c.source, c.target"""

def _tokens(column: str, name: str) -> str:
    """CTE ``name``: game_key, ordinal, lft, rgt for the tokens of a packed map column."""
    pieces = f"str_split(regexp_replace({column}, '[{{}}]', '', 'g'), ',')"
    colon = "strpos(piece, ':')"
    return f"""
{name} as (
  select game_key, ordinal, piece,
         case when {colon} > 0 then {_strip(f"substr(piece, 1, {colon} - 1)")} else piece end as lft,
         case when {colon} > 0 then {_strip(f"substr(piece, {colon} + 1)")} end as rgt
  from (select game_key, row_number() over (partition by game_key order by i) as ordinal, piece from (
          select game_key, i, {_strip('p')} as piece
          from (select game_key, unnest({pieces}) as p, generate_subscripts({pieces}, 1) as i
                from legacy_results where {column} is not null))
        where piece <> ''))"""


_TOKEN_CTES = _tokens("finish_map", "tok")

_ORDER_CTES = _tokens("order_map", "otok") + f""",
onames as (
  select game_key, ordinal,
         case when {_int('lft')} is not null and {_int('rgt')} is null then rgt else lft end as name,
         case when {_int('lft')} is not null and {_int('rgt')} is null then {_int('lft')} else {_int('rgt')} end as position
  from otok)"""

PLAYER_BY_PLACE = "with " + _TOKEN_CTES + f""",
n as (select game_key, count(*) as n from tok group by 1),
places as (select game_key, p.place from n, range(1, n.n + 1) p(place))
select pl.game_key, cast(pl.place as integer) as place,
       (select arg_min(lft, ordinal) from tok t where t.game_key = pl.game_key and {_int('t.rgt')} = pl.place) as player_name
from places pl"""

PLACEMENT_TOKENS = "with " + _TOKEN_CTES + "," + _ORDER_CTES + """,
lookups as (select distinct game_key, name as lookup from onames)
select l.game_key, l.lookup,
       (select arg_min(concat_ws(':', t.lft, t.rgt), t.ordinal) from tok t
        where t.game_key = l.game_key and t.lft = l.lookup) as token
from lookups l"""

ALIGNED_SEATS = "with " + _TOKEN_CTES + "," + _ORDER_CTES + "," + _tokens("deck_map", "dtok") + f""",
repeated as (select game_key from tok group by game_key, lft having count(*) > 1),
opos as (select game_key, name, arg_min(position, ordinal) as position from onames group by all)
select t.game_key, cast(t.ordinal as integer) as ordinal, t.lft as player_name,
       {_int('t.rgt')} as finish_place, d.lft as deck_name, o.position
from tok t left join dtok d on d.game_key = t.game_key and d.ordinal = t.ordinal
           left join opos o on o.game_key = t.game_key and o.name = t.lft
where t.game_key not in (select game_key from repeated)"""

LEGACY_WINNERS = "with aligned as (" + ALIGNED_SEATS + """)
select a.game_key, l.played_on, arg_max(a.player_name, a.ordinal) as winner,
       arg_max(a.deck_name, a.ordinal) as deck_name, arg_max(a.position, a.ordinal) as position
from aligned a join legacy_results l using (game_key) where a.finish_place = 1
group by a.game_key, l.played_on"""

PACKED_PLACEMENTS = "with " + _RESULT_CTES + """
select game_key, string_agg(player_name || ':' || finish_place || ',', '' order by entry_idx) as packed
from placed group by game_key having count(finish_place) = count(*)"""

REPORT_LINES = "with " + _POD_CTES + """,
shared as (
  select a.player_name, b.player_name as opponent, a.won, p.pod
  from outcomes a join outcomes b on a.game_key = b.game_key and a.player_name <> b.player_name
  join pods p on p.game_key = a.game_key),
h2h as (select player_name, opponent, count(distinct pod) filter (where won) as pods_won,
               count(distinct pod) as shared_pods from shared group by all),
pod_lines as (
  select player_name, 'pod' as kind,
         player_name || ' won ' || wins || '/' || games || ' - ' || (h // 100) || '.' || lpad((h % 100)::varchar, 2, '0')
           || '% pod:' || array_to_string(pod, ' ') as line
  from (select *, floor((wins * 20000 + games) / (2 * games))::bigint as h from pod_rates) where wins > 0),
matchup_lines as (
  select p.player_name, 'matchup' as kind,
         p.player_name || ' {' || coalesce(string_agg(
             chr(39) || h.opponent || chr(39) || ': ' || chr(39) || h.pods_won || '/' || h.shared_pods || chr(39),
             ', ' order by h.shared_pods desc, h.opponent), '') || '}' as line
  from (select distinct player_name from accepted) p left join h2h h using (player_name) group by p.player_name)
select * from pod_lines union all select * from matchup_lines"""

DECKS_OF_BUSIEST_OWNER = "with " + _ROSTER_CTES + """,
decks as (select name, owner from deck_book union select deck_name, player_name from accepted where deck_name is not null),
busiest as (select owner from decks group by owner order by count(*) desc, owner limit 1)
select distinct name from decks where owner = (select owner from busiest)"""

GAMES_OF_TYPED_NAMES = "with " + MERGED_PLAYERS.removeprefix("with ").replace(
    "\nselect name,", "\n, merged as (select name,", 1) + """)
select name, games from merged where name in (select player from rosters)"""

EXPORTED_SEATS = "with " + _ROSTER_CTES + """
select game_key, entry_idx, player_name as player, deck_name as deck, cast(order_position as varchar) as pos
from accepted"""

REGISTERED_SEATS = "with " + _ROSTER_CTES + """
select game_id, game_key, entry_idx, player_name, deck_name, order_position from seats"""

DECK_WIN_RATE_BY_POSITION = "with " + _POD_CTES + """
select o.deck_name, p.pod_size::int as pod_size, o.order_position, count(*) as games,
       count(*) filter (where o.won) as wins, 100.0 * count(*) filter (where o.won) / count(*) as win_rate
from outcomes o join pods p using (game_key) where o.finished and o.deck_name is not null group by all"""

RIVALRIES = "with " + _RESULT_CTES + """,
pairs as (
  select a.player_name as player_a, b.player_name as player_b, count(*) as shared_games,
         count(*) filter (where a.won) as wins_a, count(*) filter (where b.won) as wins_b
  from outcomes a join outcomes b on a.game_key = b.game_key and a.player_name < b.player_name group by all)
select *, shared_games - wins_a - wins_b as others_won from pairs where shared_games >= 5"""

MOST_PLAYED_PODS = "with " + _POD_CTES + """
select player_name, pod, games, wins from (
  select *, row_number() over (partition by player_name order by games desc, array_to_string(pod, ' ')) as rn
  from pod_rates) where rn = 1"""

COMEBACKS = "with " + _RESULT_CTES + _LEDGER_ONLY + """,
lows as (select game_key, turn_seq, min(life) as low from life group by all),
trailed as (select distinct l.game_key, l.player_name from life l join lows w using (game_key, turn_seq)
            where l.life = w.low)
select o.player_name, count(*) as games_trailing, count(*) filter (where o.won) as comebacks,
       count(*) filter (where o.won) * 100.0 / count(*) as comeback_rate
from outcomes o join trailed t using (game_key, player_name) where o.finished group by o.player_name"""

TURN_LENGTHS = "with active as (" + ACTIVE_PLAYERS + """),
ends as (select game_key, turn_seq, max(ts) as ts from turn_marks group by all),
lengths as (
  select a.active_player as player_name, epoch_us(e.ts) - epoch_us(b.ts) as us
  from active a join ends e using (game_key, turn_seq)
  join ends b on b.game_key = a.game_key and b.turn_seq = a.turn_seq - 1)
select player_name, count(*) as turns, avg(us) / 1e6 as avg_seconds, max(us) / 1e6 as longest_seconds
from lengths where us > 0 group by player_name"""

KNOCKOUTS = "with " + _RESULT_CTES + _LEDGER_ONLY + """,
gone as (select game_key, player_name, min(turn_seq) as turn_seq from life where life <= 0 group by all),
hits as (
  select c.game_key, c.turn_seq, c.target as player_name, c.source, sum(coalesce(c.amount, 0)) as dealt
  from cells c join accepted a on a.game_key = c.game_key and a.player_name = c.source
  where c.source <> c.target group by all),
hardest as (
  select *, row_number() over (partition by game_key, turn_seq, player_name order by dealt desc, source) as rn
  from hits where dealt > 0)
select g.game_key, g.player_name, g.turn_seq, l.life, h.source as knocked_out_by, o.won
from gone g join life l using (game_key, player_name, turn_seq)
join outcomes o using (game_key, player_name)
left join hardest h on h.game_key = g.game_key and h.turn_seq = g.turn_seq and h.player_name = g.player_name and h.rn = 1"""

GAME_RECAPS = "with " + _RESULT_CTES + _LEDGER_ONLY + ", totals as (" + DAMAGE_PER_SEAT + """),
sizes as (select game_key, max(game_date) as game_date, cast(count(*) as integer) as pod_size from accepted group by game_key),
times as (select game_key, (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 as seconds from turn_marks group by game_key)
select r.game_id, r.game_key, s.game_date, s.pod_size, r.winner, r.deck_name, r.turns, t.seconds,
       (select sum(taken) from totals x where x.game_key = r.game_key) as damage,
       d.player_name as top_dealer, e.life as winner_life, w.low as winner_low, e.alive
from results r join sizes s using (game_key) left join times t using (game_key)
left join (select *, row_number() over (partition by game_key order by dealt desc, player_name) as rn
           from totals where dealt > 0) d on d.game_key = r.game_key and d.rn = 1
left join (select game_key, player_name, min(life) as low from life group by all) w
  on w.game_key = r.game_key and w.player_name = r.winner
left join (select l.game_key, l.player_name, l.life,
                  cast(count(*) filter (where l.life > 0) over (partition by l.game_key) as integer) as alive
           from life l join lengths n on n.game_key = l.game_key and n.turns = l.turn_seq) e
  on e.game_key = r.game_key and e.player_name = r.winner"""

CAREERS = "with " + _RESULT_CTES + ", old_seats as (" + ALIGNED_SEATS + "), old_wins as (" + LEGACY_WINNERS + """),
played as (
  select player_name, game_date as day, 1 as live, 0 as old, won::int as won from outcomes
  union all
  select s.player_name, l.played_on, 0, 1, (w.winner is not null)::int
  from old_seats s join (select distinct game_key, played_on from legacy_results) l using (game_key)
  left join old_wins w on w.game_key = s.game_key and w.winner = s.player_name
  where s.player_name <> '')
select player_name, sum(live) as live_games, sum(old) as legacy_games, sum(won) as wins,
       100.0 * sum(won) / count(*) as win_rate, min(day) as first_played, max(day) as last_played
from played group by player_name"""
