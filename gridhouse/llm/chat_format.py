"""Conversations as training text: typed content parts, turn markers, escaped texts and a loss mask.

A message is a list of parts. Each kind of part has its own visitor: text is escaped, an attachment leaves a
placeholder in its place and a record of what it refers to and how many tokens it expands to. Everything is
expressed in Spark's own column functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a message consists of; ``size`` is the number of patches, seconds or pages of an attachment.
PART = "struct<kind: string, text: string, reference: string, size: double>"
#: Tokens that one patch of an image, second of audio or page of a document expands to.
PART_TOKENS = {"image": 1, "audio": 25, "document": 800}

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that this or another common template gives a meaning start with one of these: <|, <s>, </s>, [INST], [/INST].
_CONTROL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    r"""``text`` without control strings: each gets a backslash after its first character, as does one that has some.

    So ``unescape`` gives every text back, and texts without control strings stay as they are.
    """
    return F.regexp_replace(text, rf"([<\[]\\*+){_CONTROL}", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)\\{_CONTROL}", "$1")


def text_part(text: Column) -> Column:
    """A message that is only text, as its list of parts."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("reference"), F.lit(None).cast("double").alias("size")))


def _placeholder(part: Column) -> Column:
    shown = F.when(part["kind"] == "text", escape(F.coalesce(part["text"], F.lit(""))))
    for kind in PART_TOKENS:
        shown = shown.when(part["kind"] == kind, F.lit(f"<|{kind}|>"))
    return shown.otherwise(F.lit("<|unknown|>"))


def _attachment(part: Column) -> Column:
    tokens = F.lit(0)
    for kind, each in PART_TOKENS.items():
        tokens = F.when(part["kind"] == kind, F.ceil(F.coalesce(part["size"], F.lit(0.0)) * each)).otherwise(tokens)
    return F.struct(part["kind"].alias("kind"), part["reference"].alias("reference"), tokens.cast("long").alias("tokens"))


def format_conversations(messages: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conv_id of ``messages`` (conv_id, turn, role, parts: array of ``PART``).

    ``segments`` are the pieces of the formatted text in order, each with its ``loss``: true for what ``loss_role``
    says, false for markers and everyone else. ``attachments`` match the placeholders in order; a part of unknown or
    null kind has one too, of no tokens. Messages go by turn, nulls first, then by role and text; repeated ones stay.
    Null roles, parts and texts are empty. One conversation must fit a row, since its text does.
    """
    parts = F.filter(F.coalesce("parts", F.array().cast(f"array<{PART}>")), lambda p: p.isNotNull())
    role = F.coalesce("role", F.lit(""))
    shown = messages.select(
        "conv_id",
        F.struct(
            F.col("turn").isNotNull().alias("known"),
            "turn",
            role.alias("role"),
            F.array_join(F.transform(parts, _placeholder), "").alias("text"),
            F.transform(F.filter(parts, lambda p: ~p["kind"].eqNullSafe("text")), _attachment).alias("attachments"),
        ).alias("message"),
    )
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    pieces = lambda m: F.array(
        segment(F.concat(F.lit(TURN), escape(m["role"]), F.lit(TEXT)), F.lit(False)),
        segment(m["text"], m["role"] == loss_role),
        segment(F.lit(END), F.lit(False)),
    )
    grouped = shown.groupBy("conv_id").agg(F.array_sort(F.collect_list("message")).alias("messages"))
    return grouped.select(
        "conv_id",
        F.flatten(F.transform("messages", pieces)).alias("segments"),
        F.flatten(F.transform("messages", lambda m: m["attachments"])).alias("attachments"),
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def parse_turns(text: Column) -> Column:
    """The turns of a formatted text: an array of role and text, as they were before escaping."""
    turns = F.filter(F.split(text, r"<\|end\|>"), lambda t: t != "")
    split = F.transform(turns, lambda t: F.split(F.substr(t, F.lit(len(TURN) + 1)), r"<\|text\|>", 2))
    return F.transform(split, lambda t: F.struct(unescape(t[0]).alias("role"), unescape(t[1]).alias("text")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of conversations, read back from what ``format_conversations`` made of them."""
    text = formatted.select("conv_id", formatted_text(F.col("segments")).alias("text"), loss_text(F.col("segments")).alias("loss"))
    parsed = text.withColumn("turns", parse_turns(F.col("text")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
