"""Chat transcripts as one training string each, with a loss mask.

The template is ``### role: text</turn>``; adjacent turns of one role share a header.
Texts are escaped with backslashes, so control strings inside them never look like the
template's own, and ``read_back`` recovers every turn exactly. Everything is a Spark
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, COLON, END = "### ", ": ", "</turn>"


def escape(text: Column) -> Column:
    """Put a backslash before each backslash, each #, the slash of </ and the blank of ': '."""
    return F.regexp_replace(text, r"([\\#]|(?<=<)/|(?<=:)\x20)", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", learn: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` (the whole string) and ``pieces``
    (the same string cut into {text, loss}, where loss marks what ``learn`` said).

    Turns are ordered by turn number, then role, then text, nulls first; repeated rows
    stay. A null role or text counts as empty, and rows with a null conversation id form
    one conversation. Other input columns are ignored; no rows in, no rows out.
    """
    said = turns.select(F.col(conv).alias("conv_id"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")).alias("said"))
    sorted_turns = said.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("turns"))
    starts = sorted_turns.withColumn("starts", F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"])))
    merged = starts.withColumn("blocks", F.transform("starts", lambda i, j: F.slice(
        "turns", i + 1, F.coalesce(F.get("starts", j + 1), F.size("turns")) - i)))

    def piece(value, loss) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    def spoken(block: Column) -> Column:
        who = block[0]["role"]
        head = F.array(piece(F.concat(F.lit(HEAD), escape(who), F.lit(COLON)), F.lit(False)))
        return F.concat(head, F.flatten(F.transform(block, lambda t: F.array(
            piece(escape(t["text"]), who == learn), piece(F.lit(END), F.lit(False))))))

    pieces = merged.select("conv_id", F.flatten(F.transform("blocks", spoken)).alias("pieces"))
    return pieces.select("conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
                         "pieces")


def read_back(formatted: Column) -> Column:
    """The turns of a formatted string, as an array of {role, text}."""
    cut = F.split(formatted, HEAD, -1)
    blocks = F.slice(cut, 2, F.size(cut) - 1)

    def turns(block: Column) -> Column:
        who = F.substring_index(block, COLON, 1)
        said = F.split(F.substr(block, F.length(who) + len(COLON) + 1), END, -1)
        return F.transform(F.slice(said, 1, F.size(said) - 1),
                           lambda t: F.struct(unescape(who).alias("role"), unescape(t).alias("text")))
    return F.flatten(F.transform(blocks, turns))


def loss_text(pieces: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")
