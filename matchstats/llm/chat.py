"""Formatting conversations as training windows with a loss mask.

Turn sizes are summed along each conversation, and the running total cuts it into
turn-aligned windows. Each later window starts with the conversation's system turn and the
last few turns of the window before it. Those are context only: the loss mask covers each
assistant text once, in the window where it appears first.

A turn is written as ``<turn ROLE>``, a line break, its text and ``</turn>`` with a line
break. Backslashes and these control strings are escaped inside roles and texts, so a
window can be read back exactly. Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256
CHARS_PER_TOKEN = 4
_END = "</turn>\n"


def escape(text: Column) -> Column:
    """``text`` without any control string; ``unescape`` restores it."""
    for plain, escaped in (("\\", "\\\\"), ("<turn", "<\\turn"), ("</turn", "<\\/turn"), (">\n", ">\\\n")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", window_tokens: int = WINDOW_TOKENS,
                         history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """One row per training window: the conversation, ``window`` (from 1), ``text``, ``repeated`` and ``loss``.

    A window takes the turns that start within ``window_tokens`` of each other, so it
    exceeds that by at most its last turn, and no turn is cut or dropped. ``repeated``
    counts the leading turns that are only context: the first system turn and up to
    ``history_tokens`` of the turns just before. ``loss`` holds the ranges (``start`` from 1,
    ``length``, in code points) of the assistant texts to learn from.

    Tokens are estimated from characters. Null roles and texts count as empty, null turn
    numbers come first, and turns with equal numbers are ordered by role and text.
    Repeated rows are repeated turns. Other columns are ignored.
    """
    said = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("said"))
    order = Window.partitionBy("conv").orderBy("turn", "role", "said")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    tokens = F.ceil(F.length("said") / CHARS_PER_TOKEN) + 4
    sized = (said.withColumn("tokens", tokens).withColumn("n", F.row_number().over(order))
             .withColumn("start", F.sum("tokens").over(upto) - F.col("tokens"))
             .withColumn("window", F.dense_rank().over(
                 Window.partitionBy("conv").orderBy(F.floor(F.col("start") / window_tokens)))))
    conversation = Window.partitionBy("conv")
    placed = (sized.withColumn("end", F.max(F.col("start") + F.col("tokens")).over(Window.partitionBy("conv", "window")))
              .withColumn("last", F.max("window").over(conversation))
              .withColumn("system", F.min(F.when(F.col("role") == "system", F.col("n"))).over(conversation)))
    recent = (F.col("end") - F.col("start") <= history_tokens) & (F.col("window") < F.col("last"))
    shown = F.when(F.col("n") == F.col("system"), F.sequence("window", "last")).when(
        recent, F.array("window", F.col("window") + 1)).otherwise(F.array("window"))
    head = F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">\n"))
    body = escape(F.col("said"))
    pieces = placed.withColumn("at", F.explode(shown)).select(
        "conv", F.col("at").alias("window"), F.struct(
            "n", (F.col("at") > F.col("window")).alias("again"), (F.col("role") == "assistant").alias("answer"),
            F.length(head).alias("head"), F.length(body).alias("body"),
            F.concat(head, body, F.lit(_END)).alias("text")).alias("piece"))
    windows = pieces.groupBy("conv", "window").agg(F.sort_array(F.collect_list("piece")).alias("ps"))
    zero = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))

    def mask(a: Column, p: Column) -> Column:
        span = F.array(F.struct((a["at"] + p["head"]).alias("start"), p["body"].alias("length")))
        return F.struct((a["at"] + p["head"] + p["body"] + len(_END)).alias("at"),
                        F.when(p["answer"] & ~p["again"], F.concat(a["loss"], span)).otherwise(a["loss"]).alias("loss"))

    return windows.select(F.col("conv").alias(conv_col), "window", F.array_join("ps.text", "").alias("text"),
                          F.size(F.filter("ps", lambda p: p["again"])).alias("repeated"),
                          F.aggregate("ps", zero, mask, lambda a: a["loss"]).alias("loss"))


def read_turns(text: Column, repeated: Column) -> Column:
    """The turns (role, text) that a window shows for the first time."""
    ended = F.split(text, _END, -1)
    fresh = F.slice(ended, repeated + 1, F.size(ended) - 1 - repeated)
    return F.transform(fresh, lambda t: F.struct(
        unescape(F.substring(F.substring_index(t, ">\n", 1), 7, 1 << 30)).alias("role"),
        unescape(t.substr(F.length(F.substring_index(t, ">\n", 1)) + 3, F.length(t))).alias("text")))


def read_loss(text: Column, loss: Column) -> Column:
    """All text under a window's loss mask, unescaped and joined."""
    return F.array_join(F.transform(loss, lambda s: unescape(text.substr(s["start"], s["length"]))), "")


def summarize_windows(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What each conversation's windows say when read back: turns, learned text and their digests."""
    read = windows.select(
        F.col(conv_col).alias("conv"), F.length("text").alias("chars"), F.struct(
            "window", read_turns(F.col("text"), F.col("repeated")).alias("turns"),
            read_loss(F.col("text"), F.col("loss")).alias("loss")).alias("w"))
    whole = read.groupBy("conv").agg(F.sort_array(F.collect_list("w")).alias("ws"), F.sum("chars").alias("chars"))
    turns, loss = F.flatten("ws.turns"), F.array_join("ws.loss", "")
    listed = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select(F.col("conv").alias(conv_col), F.size(turns).cast("bigint").alias("n_turns"),
                        F.sha2(listed, 256).alias("turns_sha256"), F.length(loss).cast("bigint").alias("loss_chars"),
                        F.sha2(loss, 256).alias("loss_sha256"), F.col("chars").cast("bigint").alias("formatted_chars"))
