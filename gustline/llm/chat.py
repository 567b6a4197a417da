"""Chat conversations as training windows with a loss mask.

Every turn's place is the number of tokens before it.  A conversation that fits
the budget is one window.  A longer one is cut into spans of equal length on that
line, and a turn belongs to the span in which it begins, so turns stay whole.  A
window holds the conversation's system turn, the turns right before the span's
first one as history, and the span's own turns.  The last turn before them is
always there, however long, so no reply is learned without its prompt.  Only the
text of assistant turns that are the window's own counts for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.staging import WORD, running_total, staged

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings start with < or [, and one of these follows.
CONTROL = "(?=\\||/?s>|/?INST\\])"
# Tokens that a turn takes besides its words.
TURN_TOKENS = 4
# Turns of a conversation that are lined up in one go.
LINE_TURNS = 1024


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of every control string; one that has some gets one more."""
    return F.regexp_replace(text, f"([<\\[])(\\\\*){CONTROL}", "$1\\\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, f"([<\\[])\\\\(\\\\*){CONTROL}", "$1$2")


def chat_windows(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", budget: int = 1024, system: int = 256, history: int = 256) -> DataFrame:
    """One row per window: ``conv``, ``window``, ``formatted``, ``context_turns`` and ``loss``.

    A token is a word, and each turn takes a few more.  A window keeps to
    ``budget`` tokens if its system turn has at most ``system`` and every turn at
    most a third of the rest, and half of what ``history`` leaves of it; longer
    turns stay whole and make it longer.  A first turn with the role ``system`` is the system turn.
    ``context_turns`` counts the repeated turns at the window's start; ``loss``
    lists the ``start`` and ``stop`` of the text to learn, in characters.

    Turns follow each other by number, null last, then by role and text; repeated
    rows count as turns.  Null texts and roles count as empty.  Texts may hold
    control strings: they are escaped, and ``read_turns`` restores them.
    """
    span = min((budget - system - history) // 2, (budget - system) // 3)
    history = min(history, span)
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.coalesce(F.col(turn_col).cast("long"), F.lit(2**62)).alias("turn"), role.alias("role"), text.alias("text"),
        (F.regexp_count(text, F.lit(WORD)) + TURN_TOKENS).cast("long").alias("tokens"),
    ).withColumn("line", F.expr(f"turn div {LINE_TURNS}"))
    placed = running_total(rows, ["conv"], "line", [F.col("turn"), F.col("role"), F.col("text")], "tokens", "place")
    # The turns that begin within the budget show whether the conversation ends there, too.
    end, near = F.col("place") + F.col("tokens"), Window.partitionBy("conv", F.expr(f"place div {budget + 1}"))
    placed = placed.withColumn("end", end).withColumn("fits", F.max("end").over(near) <= budget)
    window, following = (F.when(F.col("fits"), F.lit(0)).otherwise(F.expr(f"{at} div {span}")).cast("long") for at in ("place", "end"))
    placed = staged(placed.select("conv", "place", "fits", window.alias("window"), following.alias("following"), (F.col("role") == "assistant").alias("learn"),
                                  F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)).alias("head"), escape(F.col("text")).alias("body"),
                                  ((F.col("place") == 0) & (F.col("role") == "system")).alias("system")), "placed_turns")

    ahead = (F.col("window") + 1) * span - F.col("place")
    # The last turn before a window's first one ends where that begins, maybe several spans on.
    again = F.when(F.col("system") | F.col("fits"), F.lit(None)).when(F.col("following") > F.col("window"), F.col("following")).when(
        ahead <= history, F.col("window") + 1)
    uses = F.array_compact(F.array("window", again))
    own = placed.withColumn("use", F.explode(uses)).withColumn("repeated", F.col("use") > F.col("window")).withColumn("window", F.col("use"))
    last = placed.groupBy(F.col("conv").alias("of")).agg(F.max("window").alias("last")).where("last > 0")
    systems = placed.where("system").join(last, F.col("conv").eqNullSafe(F.col("of"))).withColumn(
        "window", F.explode(F.sequence(F.lit(1).cast("long"), "last"))).withColumn("repeated", F.lit(True))
    columns = ["conv", "window", "place", "repeated", "learn", "head", "body"]

    before = Window.partitionBy("conv", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("head") + F.length("body") + len(END)
    laid = own.select(*columns).union(systems.select(*columns)).withColumn(
        "start", (F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("head")).cast("int"))
    learned = F.when(F.col("learn") & ~F.col("repeated"), F.struct("start", (F.col("start") + F.length("body")).alias("stop")))
    parts = F.sort_array(F.collect_list(F.struct("place", F.concat("head", "body", F.lit(END)).alias("turn"))))
    windows = laid.groupBy("conv", "window").agg(
        parts.alias("parts"), F.sort_array(F.collect_list(learned)).alias("loss"), F.count_if("repeated").cast("int").alias("context_turns"))
    # A very long turn leaves spans behind it in which no turn begins.
    return windows.where(F.col("context_turns") < F.size("parts")).select(
        "conv", "window", F.array_join(F.transform("parts", lambda p: p["turn"]), "").alias("formatted"), "context_turns", "loss")


def read_turns(formatted: Column, context_turns: Column) -> Column:
    """The window's own turns, as an array of ``role`` and ``text``."""
    parts = F.split(formatted, "<\\|end\\|>", -1)
    own = F.slice(parts, context_turns + 1, F.size(parts) - 1 - context_turns)

    def turn(part: Column) -> Column:
        pair = F.split(part, "<\\|text\\|>", 2)
        return F.struct(unescape(F.substring(pair[0], F.lit(len(TURN) + 1), F.length(pair[0]))).alias("role"), unescape(pair[1]).alias("text"))

    return F.transform(own, turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the window's loss mask."""
    return F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["stop"] - s["start"])))
