r"""Conversations as training texts of bounded length, with the parts that count for the loss.

A conversation becomes one or more windows.  Each holds whole turns, as many as fit a budget of
tokens.  Running sums of the turns' tokens tell where the next window starts.  A later window repeats the system
turn and the last turns before it, which then don't count for the loss again.

Each turn is marked as `<|im_start|>role`, a new line, the text and `<|im_end|>`.  Control strings that
stand in a text, also those of other chat formats, get a backslash after their first character,
and one more where there are some already, so `read_turns` gives back the exact text.

Everything is an expression over columns.  Long conversations are cut into sections of SECTION turn
numbers first, so that none is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECTION = 128

START, END = "<|im_start|>", "<|im_end|>\n"
# What may follow the first character and any backslashes of a control string.
_CONTROL = r"\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_CONTROL})", "$1$2")


def _role_line(role: Column) -> Column:
    """The role without line breaks."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def _role(line: Column) -> Column:
    return F.replace(F.replace(unescape(line), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def estimated_tokens(text: Column) -> Column:
    """A token for every four bytes, and four for the marks of the turn."""
    return F.ceil(F.octet_length(text) / 4) + 4


def _spans(ends: Column, room: Column) -> Column:
    """The number of the span, from 0, in which the last of some running sums falls.

    A span takes turns while their tokens fit the room, and one turn at least.
    """
    start = F.struct(F.lit(0).alias("span"), F.lit(0).cast("long").alias("base"), F.lit(0).cast("long").alias("last"))

    def step(state: Column, end: Column) -> Column:
        full = (end - state["base"] > room) & (state["last"] > state["base"])
        return F.struct((state["span"] + full.cast("int")).alias("span"), F.when(full, state["last"]).otherwise(state["base"]).alias("base"),
                        end.alias("last"))

    return F.aggregate(ends, start, step, lambda state: state["span"])


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 256, trained_role: str = "assistant",
                         tokens: Callable[[Column], Column] = estimated_tokens) -> DataFrame:
    """(conv_id, window, text, loss, n_repeated, n_tokens) for the windows of all conversations.

    turns hold conv_id, turn, role and text.  loss lists the start and end, in characters, of the
    texts of trained_role, each in one window only.  The first n_repeated turns of a window repeat
    earlier ones: the first system turn, and turns of up to `history` tokens.  window grows through a conversation,
    with gaps.  A window holds up to `budget` tokens, more only if a single turn with the system turn needs them.

    Equal turn numbers are ordered by role and text.  A missing turn number comes just before 0, a missing
    role or text counts as empty; a missing conv_id is a conversation of its own.  Repeated rows count one
    by one.  A new section of 128 turn numbers starts a window without history.  Other columns don't matter.
    """
    number = F.coalesce(2 * F.col("turn").cast("long") + 1, F.lit(0))
    # A struct has no null, so that a missing conv_id joins with itself.
    rows = turns.select(F.struct("conv_id").alias("conv"), number.alias("turn"), F.floor(number / (2 * SECTION)).alias("section"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    first_system = rows.filter("role = 'system'").groupBy("conv").agg(F.min(F.struct("turn", "text")).alias("system"))
    systems = rows.select("conv", "section").distinct().join(first_system, "conv").select("conv", "section", "system")
    sized = systems.select("conv", "section", F.col("system.turn").alias("system_turn"), tokens(F.col("system.text")).cast("long").alias("system_tokens"))

    is_system = F.coalesce((F.col("role") == "system") & (F.col("turn") == F.col("system_turn")), F.lit(False))
    own = rows.join(sized, ["conv", "section"], "left").withColumns({"is_system": is_system, "tokens": tokens(F.col("text")).cast("long")})
    section = Window.partitionBy("conv", "section")
    ordered = section.orderBy("turn", "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    # The system turn is part of every window, so its tokens are set aside.
    summed = own.withColumns({"end": F.sum(F.when(F.col("is_system"), 0).otherwise(F.col("tokens"))).over(so_far), "place": F.row_number().over(ordered)})
    summed = summed.withColumns({"ends": F.collect_list("end").over(so_far), "total": F.max("end").over(section)})
    room = F.greatest(F.lit(budget - history) - F.coalesce("system_tokens", F.lit(0)), F.lit(1))
    placed = summed.withColumn("span", _spans(F.col("ends"), room)).drop("ends")
    placed = placed.withColumn("span_end", F.max("end").over(Window.partitionBy("conv", "section", "span")))
    again = (~F.col("is_system") & (F.col("span_end") < F.col("total")) & (F.col("span_end") - F.col("end") + F.col("tokens") <= history))
    copies = F.when(again, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    shown = placed.select("*", F.explode(copies).alias("repeated")).withColumn("window", F.col("span") + F.col("repeated"))

    turn = F.struct("place", "turn", (F.col("repeated") == 1).alias("repeated"), "is_system", "role", "text", "tokens")
    windows = (shown.groupBy("conv", "section", "window").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
               .join(systems, ["conv", "section"], "left"))
    lead = (F.col("system.turn") <= F.get("turns", F.lit(0))["turn"]) & ~F.exists("turns", lambda t: t["is_system"])
    head = F.when(lead, F.array(F.struct(F.lit(0).alias("place"), F.col("system.turn").alias("turn"), F.lit(True).alias("repeated"), F.lit(True).alias("is_system"),
                                         F.lit("system").alias("role"), F.col("system.text").alias("text"), tokens(F.col("system.text")).cast("long").alias("tokens"))))
    windows = windows.withColumn("turns", F.concat(F.coalesce(head, F.slice("turns", 1, 0)), "turns"))
    marked = F.transform("turns", lambda t: F.struct(F.concat(F.lit(START), _role_line(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("text"),
                                                     ((t["role"] == trained_role) & ~t["repeated"]).alias("trained")))
    windows = windows.select("conv", "section", "window", "turns", marked.alias("marked"))

    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(t["head"])
        end = start + F.length(t["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"), F.when(t["trained"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return windows.select(
        F.col("conv.conv_id").alias("conv_id"), (F.col("section") * (1 << 32) + F.col("window")).alias("window"),
        F.array_join(F.transform("marked", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "").alias("text"),
        F.aggregate("marked", nothing, add, lambda state: state["spans"]).alias("loss"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["tokens"]).alias("n_tokens"))


def read_turns(text: Column) -> Column:
    """The (role, text) of all turns of a window's text."""
    pieces = F.split(text, END.replace("|", r"\|"))
    bodies = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.substr(p, F.lit(len(START) + 1)))

    def parsed(body: Column) -> Column:
        line = F.substring_index(body, "\n", 1)
        return F.struct(_role(line).alias("role"), unescape(F.substr(body, F.length(line) + 2)).alias("text"))

    return F.transform(bodies, parsed)


def trained_texts(text: Column, loss: Column) -> Column:
    """The texts that count for the loss, as they stood in the conversation."""
    return F.transform(loss, lambda s: unescape(F.substr(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
