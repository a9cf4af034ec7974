"""Chat turns as training text, with a mask over what the model should learn to say.

A turn's content is text alone or a list of typed parts: text, images, sounds
and documents. Each kind has its own rule; the turn's text keeps the parts in
order, with a placeholder such as ``<image 2>`` for the second part, and the
attachment's reference and the tokens it will take are listed beside it.

Turns look like ``<turn user>text</turn>`` and a line break. Where a text holds
such a mark itself, a backslash after its ``<`` sets it apart; ``unescape``
takes exactly that backslash out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = "array<struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>"
# Side of the image squares, length of the sound frames, and text of a page that one token, or so many, stand for.
PATCH_PIXELS, FRAMES_A_SECOND, TOKENS_A_PAGE = 28, 25, 1_000
# Turns in one piece of a long conversation.
PIECE_TURNS = 64

ATTACHMENTS = {
    "image": lambda part: F.ceil(part["width"] / PATCH_PIXELS) * F.ceil(part["height"] / PATCH_PIXELS),
    "audio": lambda part: F.ceil(part["seconds"] * FRAMES_A_SECOND),
    "document": lambda part: part["pages"].cast("long") * TOKENS_A_PAGE,
}
MARKS = "|".join(["/?turn", *ATTACHMENTS])
TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    """``text`` without anything that reads as a mark of the template."""
    return F.regexp_replace(text, rf"<(\\*)(?={MARKS})", r"<\\$1")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"<\\(\\*)(?={MARKS})", "<$1")


def part_text(part: Column, place: Column) -> Column:
    """A part as it stands in the turn: its text, or a placeholder with its place among the parts."""
    return F.when(part["kind"].isin(*ATTACHMENTS), F.format_string("<%s %d>", part["kind"], place)).otherwise(escape(F.coalesce(part["text"], F.lit(""))))


def part_tokens(part: Column) -> Column:
    """How many tokens an attachment expands to; 0 where its size isn't known."""
    tokens = F.lit(0).cast("long")
    for kind, rule in ATTACHMENTS.items():
        tokens = F.when(part["kind"] == kind, F.coalesce(rule(part).cast("long"), F.lit(0))).otherwise(tokens)
    return tokens


def format_conversations(turns: DataFrame) -> DataFrame:
    """The turns ``conv_id, turn, role`` and ``text`` or ``parts`` (see ``PARTS``) as training text.

    Returns ``conv_id, piece, text, n_turns, loss, attachments,
    attachment_tokens``. A piece holds the turns of ``PIECE_TURNS`` successive
    numbers, so that a conversation of any length is never gathered whole; its
    pieces in order are the conversation. ``loss`` lists start (from 0) and
    length, in characters of the piece, of what assistants say.

    A null text, part or role counts as empty; a part of another kind counts as
    text. Turns without a number come first, in piece null. Turns of the same
    number are ordered by role and text, and repeated rows stay. Other columns
    are ignored.
    """
    if "parts" in turns.columns:
        parts = F.filter(F.coalesce("parts", F.array().cast(PARTS)), lambda p: p.isNotNull())
        body = F.array_join(F.transform(parts, lambda p, i: part_text(p, i + 1)), "\n")
        listed = F.transform(parts, lambda p, i: F.struct((i + 1).alias("place"), p["kind"].alias("kind"), p["ref"].alias("ref"), part_tokens(p).alias("tokens")))
        attached = F.filter(listed, lambda a: a["kind"].isin(*ATTACHMENTS))
    else:
        body = escape(F.coalesce("text", F.lit("")))
        attached = F.array().cast("array<struct<place: int, kind: string, ref: string, tokens: bigint>>")
    role = F.coalesce(F.url_encode("role"), F.lit(""))
    rows = turns.select("conv_id", F.floor(F.col("turn") / PIECE_TURNS).alias("piece"), "turn", "role", body.alias("body"), attached.alias("attached"), F.concat(F.lit("<turn "), role, F.lit(">")).alias("head"))
    rows = rows.withColumn("chars", F.length("head") + F.length("body") + len(TURN_END))
    order = Window.partitionBy("conv_id", "piece").orderBy("turn", "role", "body")
    placed = rows.select(
        "conv_id", "piece",
        F.struct(
            F.row_number().over(order).alias("at"), "turn", "role", "head", "body", "attached",
            (F.sum("chars").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("body") - len(TURN_END)).alias("start"),
        ).alias("said"),
    )
    pieces = placed.groupBy("conv_id", "piece").agg(F.array_sort(F.collect_list("said")).alias("said"))
    spoken = F.filter("said", lambda t: t["role"] == "assistant")
    pieces = pieces.select(
        "conv_id", "piece",
        F.array_join(F.transform("said", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))), "").alias("text"),
        F.size("said").cast("long").alias("n_turns"),
        F.transform(spoken, lambda t: F.struct(t["start"].alias("start"), F.length(t["body"]).alias("length"))).alias("loss"),
        F.flatten(F.transform("said", lambda t: F.transform(t["attached"], lambda a: F.struct(t["turn"].alias("turn"), a["place"].alias("place"), a["kind"].alias("kind"), a["ref"].alias("ref"), a["tokens"].alias("tokens"))))).alias("attachments"),
    )
    return pieces.withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def read_turns(text: Column) -> Column:
    """``role`` and ``text`` of every turn of a formatted piece, in order."""
    marked = F.filter(F.split(text, TURN_END), lambda t: t != "")
    return F.transform(marked, lambda t: F.struct(
        F.url_decode(F.regexp_extract(t, "^<turn ([^>]*)>", 1)).alias("role"), unescape(F.regexp_replace(t, "^<turn [^>]*>", "")).alias("text")
    ))


def read_loss(text: Column, loss: Column) -> Column:
    """The texts under the loss mask of a formatted piece, in order."""
    return F.transform(loss, lambda span: unescape(F.substring(text, (span["start"] + 1).cast("int"), span["length"])))
