"""Conversations as training text, with a mask of what the model learns to say.

A formatted conversation is one text of turns::

    <s:user>question</s><s:assistant>answer<+>second message of the same role</s>

Turns of the same role that follow each other become one turn; ``<+>`` marks where one message
ends and the next begins. Inside roles and messages ``&`` is written ``&amp;`` and ``<`` is
written ``&lt;``, and in roles ``>`` is written ``&gt;``, so no message can imitate a control
string, and the original comes back exactly. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"

_NEXT_MESSAGE = "<+>"
_END = "</s>"


def _escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def _plain(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """A row a conversation: conv_id, formatted and loss_spans.

    ``turns`` needs conv_id, turn, role and text. Messages are ordered by turn, then by role
    and text; a missing turn comes first. Null roles and texts count as empty. ``loss_spans``
    has the start (from 0) and length, in characters of ``formatted``, of every message that
    the model learns: those of the assistant, without control strings. Rows without a conv_id
    form one conversation.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    collected = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(message)).alias("messages"))
    previous = F.concat(F.array(F.lit(None).cast("string")), F.col("messages.role"))
    following = F.concat(F.slice("messages.role", 2, F.greatest(F.size("messages") - 1, F.lit(0))),
                         F.array(F.lit(None).cast("string")))

    def piece(item: Column) -> Column:
        role = item["messages"]["role"]
        opening = F.when(role.eqNullSafe(item["previous"]), F.lit(_NEXT_MESSAGE)).otherwise(
            F.concat(F.lit("<s:"), F.replace(_escaped(role), F.lit(">"), F.lit("&gt;")), F.lit(">")))
        closing = F.when(role.eqNullSafe(item["following"]), F.lit("")).otherwise(F.lit(_END))
        return F.struct(opening.alias("opening"), _escaped(item["messages"]["text"]).alias("body"),
                        closing.alias("closing"), (role == LEARNED_ROLE).alias("learned"))

    pieces = collected.select("conv_id", F.transform(F.arrays_zip(
        F.col("messages"), F.slice(previous, 1, F.size("messages")).alias("previous"), following.alias("following")),
        piece).alias("pieces"))
    # Running length: where each piece starts.
    whole = F.transform("pieces", lambda p: F.concat(p["opening"], p["body"], p["closing"]))
    spans = F.aggregate(
        "pieces",
        F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda state, p: F.struct(
            (state["end"] + F.length(p["opening"]) + F.length(p["body"]) + F.length(p["closing"])).alias("end"),
            F.when(p["learned"], F.concat(state["spans"], F.array(F.struct(
                (state["end"] + F.length(p["opening"])).alias("start"), F.length(p["body"]).alias("length")))))
            .otherwise(state["spans"]).alias("spans")),
        lambda state: state["spans"])
    return pieces.select("conv_id", F.array_join(whole, "").alias("formatted"), spans.alias("loss_spans"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """conv_id, formatted, messages and learned, read back from formatted conversations.

    ``messages`` has role and text of every original message in order; ``learned`` is all text
    under the loss mask, one message after the other.
    """
    turns = F.split(F.expr(f"substring(formatted, 1, length(formatted) - {len(_END)})"), _END)

    def messages(turn: Column) -> Column:
        role = _plain(F.replace(F.regexp_extract(turn, "^<s:([^>]*)>", 1), F.lit("&gt;"), F.lit(">")))
        return F.transform(F.split(F.regexp_replace(turn, "^<s:[^>]*>", ""), r"<\+>"),
                           lambda text: F.struct(role.alias("role"), _plain(text).alias("text")))

    learned = F.transform("loss_spans", lambda span: _plain(
        F.substring("formatted", span["start"] + 1, span["length"])))
    return formatted.select("conv_id", "formatted", F.flatten(F.transform(turns, messages)).alias("messages"),
                            F.array_join(learned, "").alias("learned"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back; sizes and digests of what was read."""
    text = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))), "")
    return read_conversations(format_conversations(turns)).select(
        "conv_id", F.size("messages").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
