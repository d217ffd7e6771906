"""Conversations as training text, with a mask of what the model should learn.

A turn's content is a list of typed parts: text, images, audio and documents.
Visiting them in order gives the turn's text, in which every attachment leaves a
placeholder; the n-th placeholder of a conversation stands for the n-th entry of
``attachments``, which has its reference and how many tokens it expands to.

    <|turn|>user<|says|>What is this? <|image|><|end|>
    <|turn|>assistant<|says|>A lighthouse.<|end|>

Texts can't forge these marks: in them, a backslash is put between ``<`` and
``|``, one more than already stands there, and taken out on reading back.
All work is done by built-in column functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>\n"
#: Tokens for each unit of an attachment: image tiles, seconds of audio, document pages.
TOKENS_PER_UNIT = {"image": 256.0, "audio": 25.0, "document": 512.0}
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def text_part(text: str | Column) -> Column:
    """Plain text as the only part of a turn."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array(F.struct(
        F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units")))


def flatten_text(parts: Column) -> Column:
    """Text parts escaped and attachments as placeholders, in order. Null texts
    are empty; a part of another type counts as text."""
    def visit(part: Column) -> Column:
        return F.when(part["type"].isin(*TOKENS_PER_UNIT), F.concat(F.lit("<|"), part["type"], F.lit("|>"))).otherwise(
            escape(F.coalesce(part["text"], F.lit(""))))

    return F.coalesce(F.array_join(F.transform(parts, visit), ""), F.lit(""))


def attachments(parts: Column) -> Column:
    """Type, reference and expanded token count of each attachment, in order.
    Unknown sizes count as one unit."""
    rate = F.create_map(*(F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair))
    others = F.filter(parts, lambda part: part["type"].isin(*TOKENS_PER_UNIT))
    return F.coalesce(F.transform(others, lambda part: F.struct(
        part["type"].alias("type"), part["ref"].alias("ref"),
        F.ceil(F.coalesce(part["units"], F.lit(1.0)) * rate[part["type"]]).alias("tokens"))), F.array().cast("array<struct<type:string,ref:string,tokens:bigint>>"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` from rows of ``conv_id``, ``turn``, ``role``
    and ``parts``: ``n_turns``, ``formatted``, ``loss`` (begin and end, in
    characters, of what the assistant says), ``attachments`` and their
    ``attachment_tokens``.

    Turns go by number, then role and content, so repeated rows stay repeated
    turns. A null id is a conversation of its own; a null role is empty.
    """
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(TURN), escape(role), F.lit(SAYS))
    rows = turns.select("conv_id", "turn", role.alias("role"), head.alias("head"), flatten_text(F.col("parts")).alias("body"),
                        attachments(F.col("parts")).alias("attached"))
    size = F.length("head") + F.length("body") + len(END)
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "body").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("at", F.coalesce(F.sum(size).over(before), F.lit(0)))
    begin = F.col("at") + F.length("head")
    span = F.when(F.col("role") == LEARNT_ROLE, F.struct(begin.alias("begin"), (begin + F.length("body")).alias("end")))
    turn = F.struct("at", F.concat("head", "body", F.lit(END)).alias("text"), span.alias("loss"), F.col("attached"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    attached = F.flatten("turns.attached")
    return whole.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.array_join("turns.text", "").alias("formatted"),
        F.filter("turns.loss", lambda x: x.isNotNull()).alias("loss"), attached.alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("bigint"), lambda total, x: total + x["tokens"]).alias("attachment_tokens"))


def read_turns(formatted: str = "formatted") -> Column:
    """The turns of a formatted text as ``(role, text)``; placeholders stay."""
    parts = F.filter(F.split(formatted, r"<\|turn\|>"), lambda x: x != "")
    return F.transform(parts, lambda turn: F.struct(
        unescape(F.substring_index(turn, SAYS, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(turn, SAYS, -1), END, 1)).alias("text")))


def learnt_text(formatted: str = "formatted", loss: str = "loss") -> Column:
    """All text under the mask, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda span: unescape(
        F.substring(F.col(formatted), (span["begin"] + 1).cast("int"), (span["end"] - span["begin"]).cast("int")))), "")
