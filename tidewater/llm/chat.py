"""Chat formatting: typed content parts become one training text per conversation with a loss
mask, and the text can be read back exactly. Built from column expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
# A backslash goes after the first character of anything that could pass for a control string,
# of this template or of other common ones: <|...|>, <s>, </s>, [INST], [/INST].
CONTROL = r"([<\[])(?=\||/?s>|/?INST\])"
PARTS = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"
PATCH, AUDIO_TOKENS_A_SECOND, TOKENS_A_PAGE = 28, 12.5, 1024


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, r"([<\[])\\(?!\\)", "$1"), F.lit("\\\\"), F.lit("\\"))


def part_content(part: Column) -> Column:
    """A text part's escaped text, or the placeholder of an attachment. Parts of other types and
    null texts are empty."""
    placeholders = [F.when(part["type"] == kind, F.lit(mark)) for kind, mark in PLACEHOLDERS.items()]
    return F.coalesce(F.when(part["type"] == "text", escape(part["text"])), *placeholders, F.lit(""))


def part_tokens(part: Column) -> Column:
    """Tokens that a model expands an attachment's placeholder to; unknown sizes count as one
    patch, second or page."""
    def patches(side):
        return F.ceil(F.coalesce(part[side], F.lit(1)) / PATCH)
    return (F.when(part["type"] == "image", patches("width") * patches("height"))
            .when(part["type"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(1.0)) * AUDIO_TOKENS_A_SECOND))
            .otherwise(F.coalesce(part["pages"], F.lit(1)) * TOKENS_A_PAGE).cast("long"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation of ``messages (conv_id, turn, role, parts)``.

    - ``segments``: pieces of the training text in order, each marked whether it counts for the
      loss; only what assistants say does.
    - ``attachments``: for each placeholder in order its turn, kind, uri and expanded tokens.

    Rows go by turn, equal turns by role and content; repeated rows are repeated turns. A null
    role or text is empty; a null conversation id is a conversation of its own.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    attachments = F.transform(F.filter(parts, lambda p: p["type"].isin(*PLACEHOLDERS)), lambda p: F.struct(
        F.col("turn"), p["type"].alias("kind"), p["uri"].alias("uri"), part_tokens(p).alias("tokens")))
    said = messages.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.array_join(F.transform(parts, part_content), "").alias("content"),
        attachments.alias("attachments")).alias("said"))
    turns = said.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("turns"))
    pieces = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("text"), F.lit(False).alias("loss")),
        F.struct(t["content"].alias("text"), (t["role"] == "assistant").alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))
    return turns.select("conv_id", pieces.alias("segments"),
                        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as ``(role, text)``, control strings restored."""
    after = F.filter(F.split(text, r"<\|turn\|>"), lambda x, i: i > 0)
    return F.transform(after, lambda x: F.struct(
        unescape(F.substring_index(x, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(x, TEXT, -1), END, 1)).alias("text")))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, control strings restored."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def text_messages(conversations: DataFrame) -> DataFrame:
    """Messages with one text part each, from rows that hold plain ``text``."""
    part = F.struct(F.lit("text").alias("type"), F.col("text"), *(F.lit(None).cast(t).alias(n) for n, t in (
        ("uri", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))))
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def formatting_digests(conversations: DataFrame) -> DataFrame:
    """Formats plain-text conversations and reads them back: per conversation the number of
    turns and digests of all turns and of the text under the loss mask."""
    out = format_conversations(text_messages(conversations)).select(
        "conv_id", formatted_text(F.col("segments")).alias("formatted"), loss_text(F.col("segments")).alias("loss"))
    out = out.withColumn("turns", read_turns(F.col("formatted")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                      F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                      F.length("formatted").cast("long").alias("formatted_chars"))
