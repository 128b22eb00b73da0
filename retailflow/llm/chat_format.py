"""Conversations as training text, with typed content parts and a loss mask.

A turn's content is a list of parts: text, image, audio or document.  Each part
is visited in order; text is escaped and copied, any other part leaves a
placeholder such as ``<image>`` and an entry in the list of attachments, with
its reference and the tokens that a model will put in its place.  Parts are joined
by a newline.

    <s>user<t>What is this?
    <image></s><s>assistant<t>A cat.</s>

Strings of the template inside roles and texts get a backslash after their
``<`` (one more if they have some already), so ``unescape`` restores every text
exactly.  The loss mask lists the code points of the assistant's texts.

Turns are ordered by number; repeated rows are kept as turns of their own, and
turns with the same number go by role and text.  Null roles and texts count as
empty, rows without a conversation id form one conversation.  A part of unknown
type becomes text.  A conversation is one row of output, so it has to fit in
memory; conversations are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, BODY, CLOSE = "<s>", "<t>", "</s>"
# Tokens by unit of an attachment: image tiles, seconds of audio, document pages.
TOKENS_PER_UNIT = {"image": 576, "audio": 25, "document": 800}
_CONTROL = rf"(/?(?:s|t|{'|'.join(TOKENS_PER_UNIT)})>)"

PARTS_TYPE = "array<struct<type:string,text:string,ref:string,units:int>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<(\\*){_CONTROL}", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\(\\*){_CONTROL}", "<$1$2")


def text_part(text: Column) -> Column:
    """Content that is one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("int").alias("units"))).cast(PARTS_TYPE)


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["type"].isin(*TOKENS_PER_UNIT), F.lit(False))


def flatten(parts: Column) -> Column:
    """The parts in their order, one per line, attachments as placeholders."""
    return F.coalesce(F.array_join(F.transform(parts, lambda part: F.when(
        _is_attachment(part), F.concat(F.lit("<"), part["type"], F.lit(">"))).otherwise(
        escape(F.coalesce(part["text"], F.lit(""))))), "\n"), F.lit(""))


def attachments(parts: Column) -> Column:
    """Type, reference and expanded tokens of each part that isn't text."""
    rate = F.create_map(*[F.lit(x) for item in TOKENS_PER_UNIT.items() for x in item])
    return F.coalesce(F.transform(F.filter(parts, _is_attachment), lambda part: F.struct(
        part["type"].alias("type"), part["ref"].alias("ref"),
        (F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(0)) * rate[part["type"]]).cast(
            "long").alias("tokens"))), F.array().cast("array<struct<type:string,ref:string,tokens:bigint>>"))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", parts: Column | None = None) -> DataFrame:
    """One row per conversation: ``formatted``, ``loss_mask``, ``attachments``, ``expanded_tokens``.

    ``parts`` is the content column, by default the column ``text`` as one part.
    """
    content = text_part(F.col("text")) if parts is None else parts
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), flatten(content).alias("body"),
        attachments(content).alias("attached"))
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(BODY))
    in_order = Window.partitionBy("conversation").orderBy("turn", "role", "body")
    piece = F.concat(head, F.col("body"), F.lit(CLOSE))
    placed = rows.withColumn("piece", piece).select(
        "*", F.row_number().over(in_order).alias("place"),
        (F.sum(F.length("piece")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
         - F.length(F.concat(F.col("body"), F.lit(CLOSE)))).alias("start"))
    whole = placed.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct(
        "place", "piece", "role", "start", F.length("body").alias("length"),
        "attached"))).alias("turns"))
    attached = F.flatten(F.transform("turns", lambda t: t["attached"]))
    return whole.select(
        F.col("conversation").alias(conversation),
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: F.struct(
            t["start"].alias("start"), (t["start"] + t["length"]).alias("end"))).alias("loss_mask"),
        attached.alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias(
            "expanded_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation again: role and text, unescaped."""
    pieces = F.filter(F.split(formatted, CLOSE, -1), lambda piece: piece.startswith(OPEN))
    return F.transform(pieces, lambda piece: F.struct(
        unescape(F.substring_index(piece, BODY, 1).substr(F.lit(len(OPEN) + 1), F.length(piece))).alias("role"),
        unescape(piece.substr(F.length(F.substring_index(piece, BODY, 1)) + len(BODY) + 1,
                              F.length(piece))).alias("text")))


def masked_text(formatted: Column, mask: Column) -> Column:
    """What the loss covers, unescaped and joined."""
    return F.array_join(F.transform(mask, lambda span: unescape(formatted.substr(
        (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: sizes and digests of turns and loss text."""
    read = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"),
        masked_text(F.col("formatted"), F.col("loss_mask")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"), "expanded_tokens")
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars", "expanded_tokens")
