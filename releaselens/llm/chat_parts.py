"""Conversations as training texts, from turns made of typed parts.

A turn is a list of parts: text, images, audio and documents.  A visitor walks them in order and flattens
them into one string.  Text is kept, and each attachment becomes a placeholder; a list beside the string
records what each placeholder refers to and how many tokens a model expands it to.

The template marks turns with control strings.  Text that looks like one is escaped by a backslash, so that
no text can end its own turn, and `read_turns` gives back the exact texts.  The loss mask is part of the
output: a conversation is a list of segments, whose texts make up the formatted string, and segments with
`loss` are those that a model is trained to write, which are the assistant's parts.

Everything is done with DataFrame functions.  Each turn is flattened where it is read, and one shuffle brings
the turns of a conversation together.  A formatted conversation is one value and has to fit into a task.

Turns are ordered by number, then by role and content; one without a number comes first.  Null roles, parts
and texts are empty, and a part of unknown kind counts as text.  Rows without an id form one conversation.
Repeated rows appear each time, other columns are left out, and an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
PATCH = 28  # pixels on a side of the image patch that becomes one token
AUDIO_TOKENS = 25  # for each second
PAGE_TOKENS = 1024  # for each page of a document
ROLE_ESCAPES = [("%", "%25"), ("<", "%3C"), ("\n", "%0A")]


def text_only(text: str) -> Column:
    """The parts of a turn that is only text."""
    missing = [F.lit(None)] * 5
    return F.array(F.struct(F.lit("text"), F.col(text), *missing)).cast(f"array<{PART}>")


def _escaped(text: Column) -> Column:
    """One more backslash between every < and | that only backslashes separate."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


class PartVisitor:
    """Flattens parts in order.  Each kind of attachment has a method that gives its number of tokens."""

    def image(self, part: Column) -> Column:
        return F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)

    def audio(self, part: Column) -> Column:
        return F.ceil(part["seconds"] * AUDIO_TOKENS)

    def document(self, part: Column) -> Column:
        return part["pages"] * PAGE_TOKENS

    kinds = ("image", "audio", "document")

    def _attached(self, part: Column) -> Column:
        return F.coalesce(part["kind"].isin(*self.kinds), F.lit(False))

    def flatten(self, parts: Column) -> Column:
        """The turn's text.  Neighbouring texts are joined before they are escaped."""

        def visit(state: Column, part: Column) -> Column:
            placeholder = F.concat(state["done"], _escaped(state["text"]), F.lit("<|"), part["kind"], F.lit("|>"))
            text = F.concat(state["text"], F.coalesce(part["text"], F.lit("")))
            attached = self._attached(part)
            return F.struct(
                F.when(attached, placeholder).otherwise(state["done"]).alias("done"),
                F.when(attached, F.lit("")).otherwise(text).alias("text"),
            )

        start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
        return F.aggregate(parts, start, visit, lambda s: F.concat(s["done"], _escaped(s["text"])))

    def attachments(self, parts: Column) -> Column:
        """Kind, reference and number of tokens of each placeholder.  An attachment of unknown size has one."""

        def record(part: Column) -> Column:
            tokens = F.coalesce(*(F.when(part["kind"] == kind, getattr(self, kind)(part)) for kind in self.kinds), F.lit(1))
            return F.struct(
                part["kind"].alias("kind"), part["uri"].alias("uri"), F.greatest(tokens, F.lit(1)).cast("long").alias("tokens")
            )

        return F.transform(F.filter(parts, self._attached), record)


def format_conversations(
    turns: DataFrame,
    parts: Column,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    visitor: PartVisitor | None = None,
) -> DataFrame:
    """Per conversation: its id, segments (text and loss), attachments in order, and all their tokens."""
    visitor = visitor or PartVisitor()
    role = F.coalesce(F.col(role_col).cast("string"), F.lit(""))
    header = role
    for plain, code in ROLE_ESCAPES:
        header = F.replace(header, F.lit(plain), F.lit(code))
    parts = F.coalesce(parts, F.array().cast(f"array<{PART}>"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    flat = turns.select(
        F.col(conv_col).alias("conv_id"),
        F.struct(
            F.col(turn_col).alias("turn"),
            role.alias("role"),
            F.array(
                segment(F.concat(F.lit(TURN_START), header, F.lit("\n")), no),
                segment(visitor.flatten(parts), role == TRAINED_ROLE),
                segment(F.lit(TURN_END + "\n"), no),
            ).alias("segments"),
            visitor.attachments(parts).alias("attachments"),
        ).alias("turn"),
    )
    whole = flat.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    tokens = F.aggregate("attachments", F.lit(0).cast("long"), lambda sum, a: sum + a["tokens"])
    return whole.select(
        "conv_id", F.flatten("turns.segments").alias("segments"), F.flatten("turns.attachments").alias("attachments")
    ).withColumn("attached_tokens", tokens)


def formatted_text(segments: str = "segments") -> Column:
    """The string that the segments make up."""
    return F.array_join(F.col(segments)["text"], "")


def trained_text(segments: str = "segments") -> Column:
    """The texts under the loss mask, one after another, as they were before formatting."""
    trained = F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: _unescaped(s["text"]))
    return F.array_join(trained, "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string: role and parts (kind and text), an attachment's text being null."""

    def read(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        role = header
        for plain, code in reversed(ROLE_ESCAPES):
            role = F.replace(role, F.lit(code), F.lit(plain))
        body = F.substring_index(F.substr(turn, F.length(header) + 2), TURN_END, 1)
        return F.struct(role.alias("role"), _read_parts(body).alias("parts"))

    return F.transform(F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30), read)


def _read_parts(body: Column) -> Column:
    def part(kind: Column, text: Column) -> Column:
        return F.struct(kind.alias("kind"), text.alias("text"))

    def read(piece: Column, place: Column) -> Column:
        kind = F.substring_index(piece, "|>", 1)
        text = F.substr(piece, F.length(kind) + 3)
        after = F.array(part(kind, F.lit(None).cast("string")), part(F.lit("text"), _unescaped(text)))
        return F.when(place > 0, after).otherwise(F.array(part(F.lit("text"), _unescaped(piece))))

    return F.filter(F.flatten(F.transform(F.split(body, r"<\|"), read)), lambda p: F.coalesce(p["text"] != "", F.lit(True)))
