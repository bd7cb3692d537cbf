"""Training texts from logs of chat events.

A log records a conversation as it happened: whole messages, streamed deltas, edits and
regenerations. The events are folded into the final messages, which are rendered with a
template that marks turns. Control strings inside texts are escaped, so that no text can
imitate a turn, and the original can always be read back.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that this template or common others give a meaning.
CONTROLS = (START, MIDDLE, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
KINDS = ("message", "delta", "edit", "regenerate")


def escape(text: Column) -> Column:
    """Double every backslash, then put one behind the first character of each control string."""
    rests: dict[str, list[str]] = {}
    for control in CONTROLS:
        rests.setdefault(control[0], []).append(re.escape(control[1:]))
    begins = "|".join(f"{re.escape(first)}(?={'|'.join(rest)})" for first, rest in rests.items())
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"({begins})", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def message_events(rows: DataFrame) -> DataFrame:
    """Events from finished messages (conv_id, turn, role, text), each row a message.

    Rows with the same turn all stay, in the order of role and text; null turns come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return rows.select("conv_id", "role", "text", F.lit("message").alias("kind"), F.row_number().over(order).alias("message")).withColumn("seq", F.col("message"))


def final_messages(events: DataFrame) -> DataFrame:
    """Fold events into the messages that a conversation ends with.

    ``events`` has conv_id, seq (the order of events), message (the number of the message
    they are about), role, text and kind:

    - ``message`` sets the whole text of a message, ``edit`` replaces it,
    - ``delta`` adds to it,
    - ``regenerate`` discards this message and all later ones as they stood; an own text
      begins the new message.

    Null texts add nothing, and events of another kind are ignored. Events with equal seq
    count in the order of kind and text. A message of which nothing is left is absent; its
    role is that of its last event with one. Returns conv_id, message, role, text.
    """
    known = events.filter(F.col("kind").isin(*KINDS)).select("conv_id", "seq", "message", "role", "text", "kind")
    earlier = Window.partitionBy("conv_id").orderBy("message").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same = Window.partitionBy("conv_id", "message")
    discarded = F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).over(earlier)
    replaced = F.max(F.when(F.col("kind").isin("message", "edit"), F.col("seq"))).over(same)
    last = F.greatest("discarded", "replaced")
    left = known.withColumns({"discarded": discarded, "replaced": replaced}).filter(last.isNull() | (F.col("seq") >= last))
    left = left.filter((F.col("kind") != "regenerate") | F.col("text").isNotNull())
    part = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    folded = left.groupBy("conv_id", "message").agg(
        F.array_sort(F.collect_list(part)).alias("parts"), F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role")
    )
    return folded.select("conv_id", "message", "role", F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("text"))


def render(messages: DataFrame, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One training text for each conversation, as (conv_id, n_turns, segments).

    ``segments`` are the pieces of the text in order, each with ``loss``: true where a model
    should learn, which is the text of turns whose role is in ``learn``. ``full_text`` joins
    them. A null role is written as an empty one.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("message", role.alias("role"), text.alias("text"))
    ordered = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.transform(
        "turns",
        lambda t: F.array(
            piece(F.concat(F.lit(START), escape(t["role"]), F.lit(MIDDLE)), F.lit(False)),
            piece(escape(t["text"]), t["role"].isin(*learn)),
            piece(F.lit(END), F.lit(False)),
        ),
    )
    return ordered.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.flatten(segments).alias("segments"))


def full_text(segments: Column | str) -> Column:
    """The whole training text of the segments."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column | str) -> Column:
    """The original text under the loss mask."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column | str) -> Column:
    """The turns of a training text, as an array of (role, text)."""
    whole = F.filter(F.split(formatted, re.escape(END)), lambda turn: turn != "")
    halves = F.transform(whole, lambda turn: F.split(turn, re.escape(MIDDLE)))
    return F.transform(halves, lambda h: F.struct(unescape(F.substring(h[0], len(START) + 1, 2**31 - 1)).alias("role"), unescape(h[1]).alias("text")))
