"""Conversations rebuilt from their event log and written in one template, with a loss mask.

A chat service logs what happens: a message begins, an answer arrives in deltas, a user edits a
message, an answer is regenerated. The log is partitioned by conversation and sorted by sequence
number; folding the events leaves the messages as they stood at the end. Only Spark's own
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What stands before a role, between role and text, and after a text.
ROLE_MARK, TEXT_MARK, END_MARK = "<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"
#: How control strings of this and of other usual templates begin and go on. Inside a text, a
#: backslash more stands between the two parts than was written there.
_CONTROL = r"([<\[])", r"(\||/?s>|/?INST\]|</?SYS>)"


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"{_CONTROL[0]}(\\*){_CONTROL[1]}", r"$1\\$2$3")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"{_CONTROL[0]}\\(\\*){_CONTROL[1]}", "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """conv_id, message, role and text of the messages that ``events`` leave.

    An event has conv_id, seq (its place in the conversation's log), kind, message (a number that
    grows within the conversation), role and text. A ``delta`` adds its text to the message. Any
    other kind (``start``, ``edit``, ``regenerate``) begins the message anew with its text, and takes
    back what was logged before of this message and of all later ones.

    The order of rows doesn't matter. Events of one conversation with the same seq are deliveries
    of one event and count once. A null text is empty; a message's role is that of its first event that
    counts, and may be null. Rows without conv_id form a conversation. No events give no messages.
    """
    latest_first = Window.partitionBy("conv_id").orderBy(F.desc("seq"), "message", "kind", "role", "text")
    restarted = F.min(F.when(F.col("kind") != "delta", F.col("message"))).over(latest_first.rowsBetween(Window.unboundedPreceding, -1))
    seen = F.lag("seq").over(latest_first).eqNullSafe(F.col("seq")) & (F.row_number().over(latest_first) > 1)
    counted = events.select("*", restarted.alias("restarted"), seen.alias("seen"))
    counted = counted.where(~F.col("seen") & (F.col("restarted").isNull() | (F.col("restarted") > F.col("message"))))
    pieces = F.sort_array(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))))
    return counted.groupBy("conv_id", "message").agg(
        F.min_by("role", "seq").alias("role"), F.array_join(F.transform(pieces, lambda p: p["text"]), "").alias("text")
    )


def render(messages: DataFrame) -> DataFrame:
    """conv_id and parts of each conversation: its text in the template is that of all parts in a row.

    A part has text and in_loss, which is true for what an assistant wrote and nothing else. Strings
    in texts and roles that could pass for the template's marks are escaped, so :func:`read` finds
    every message as it was. A null role or text counts as empty.
    """

    def parts(m: Column) -> Column:
        def part(text: Column, in_loss: Column = F.lit(False)) -> Column:
            return F.struct(text.alias("text"), in_loss.alias("in_loss"))

        role, text = F.coalesce(m["role"], F.lit("")), F.coalesce(m["text"], F.lit(""))
        head = F.concat(F.lit(ROLE_MARK), _escaped(role), F.lit(TEXT_MARK))
        return F.array(part(head), part(_escaped(text), role == "assistant"), part(F.lit(END_MARK)))

    in_order = F.sort_array(F.collect_list(F.struct("message", "role", "text")))
    return messages.groupBy("conv_id").agg(F.flatten(F.transform(in_order, parts)).alias("parts"))


def read(chats: DataFrame) -> DataFrame:
    """conv_id, formatted (the whole text), turns (role and text of each message) and loss_text.

    loss_text joins all parts under the loss mask. Turns and loss_text are as before rendering.
    """

    def turn(written: Column) -> Column:
        halves = F.split(F.substr(written, F.lit(len(ROLE_MARK) + 1)), TEXT_MARK.replace("|", r"\|"), 2)
        return F.struct(_unescaped(halves[0]).alias("role"), _unescaped(halves[1]).alias("text"))

    whole = chats.select("conv_id", "parts", F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("formatted"))
    ended = F.split("formatted", END_MARK.replace("|", r"\|"))
    loss = F.transform(F.filter("parts", lambda p: p["in_loss"]), lambda p: _unescaped(p["text"]))
    return whole.select(
        "conv_id", "formatted", F.transform(F.slice(ended, F.lit(1), F.size(ended) - 1), turn).alias("turns"), F.array_join(loss, "").alias("loss_text")
    )


def digests(chats: DataFrame) -> DataFrame:
    """Sizes and checksums of rendered conversations, taken from what :func:`read` finds in them."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read(chats).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(lines, "UTF-8"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.encode("loss_text", "UTF-8"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
