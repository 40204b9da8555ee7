"""Chat formatting that survives a round trip through its own parser.

A conversation is written as one string.  Replies (turns of the assistant
role) stand between ``<s>`` and ``</s>``, all other turns between ``[INST]``
and ``[/INST]``; inside, the role comes first, then a newline, then the text.
A turn whose text would be read back differently (because it holds one of the
four marks, or an escaped one) is escaped: each mark gets a backslash after its
first character.  Roles are URL-encoded, which keeps them on one line and free
of marks.  Everything is built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A mark with any number of backslashes after its first character.
_MARK = r"(<|\[)(\\*)(/?s>|/?INST\])"
_ESCAPED = r"(<|\[)\\(\\*)(/?s>|/?INST\])"
_CLOSING = r"</s>|\[/INST\]"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, _MARK, r"$1\\$2$3")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _render(role: Column, body: Column, reply: Column) -> Column:
    return F.when(reply, F.concat(F.lit("<s>"), role, F.lit("\n"), body, F.lit("</s>"))).otherwise(
        F.concat(F.lit("[INST]"), role, F.lit("\n"), body, F.lit("[/INST]")))


def parse_chats(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text) in order."""
    pieces = F.filter(F.split(formatted, _CLOSING), lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        role = F.regexp_replace(head, r"^(<s>|\[INST\])", "")
        text = F.substr(piece, F.length(head) + 2)
        return F.struct(F.url_decode(role).alias("role"), _unescape(text).alias("text"))

    return F.transform(pieces, turn)


def reply_text(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, unescaped and joined without separators."""
    cut = F.transform(loss_spans, lambda s: _unescape(F.substr(formatted, s["start"] + 1, s["end"] - s["start"])))
    return F.array_join(cut, "")


def format_chats(turns: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans, n_turns.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    ``loss_spans`` lists where the reply texts stand in ``formatted``, as
    (start, end) in characters, end exclusive.  Turns are ordered by turn, then
    role, then text, so tied and repeated turns have a fixed order and all
    stay; a null turn number comes first, a null role or text counts as empty,
    and rows with a null conv_id form one conversation.  Each conversation
    becomes one string, so it must fit in one row.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    reply = F.col("role") == reply_role
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    # Render as it is, read it back, and escape only what does not come back identical.
    plain = F.array(F.struct("role", "text")) == parse_chats(_render(F.url_encode("role"), F.col("text"), reply))
    rows = rows.withColumn("body", F.when(plain, F.col("text")).otherwise(_escape(F.col("text"))))
    rows = rows.withColumn("piece", _render(F.url_encode("role"), F.col("body"), reply))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(in_order)
    end = F.sum(F.length("piece").cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.select("conv_id", place.alias("place"), "piece", end.alias("end"), reply.alias("reply"), F.length("body").alias("n"))
    stop = F.col("end") - len("</s>")
    span = F.when(F.col("reply"), F.struct((stop - F.col("n")).alias("start"), stop.alias("end")))
    parts = F.sort_array(F.collect_list(F.struct("place", "piece", span.alias("span"))))
    return rows.groupBy("conv_id").agg(parts.alias("parts")).select(
        "conv_id",
        F.array_join("parts.piece", "").alias("formatted"),
        F.filter("parts.span", lambda s: s.isNotNull()).alias("loss_spans"),
        F.size("parts").cast("long").alias("n_turns"),
    )


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what is read back from formatted conversations.

    conv_id; n_turns and turns_sha256 of the parsed turns (role, newline, text,
    newline for each); loss_chars and loss_sha256 of the text under the loss
    mask; formatted_chars of the whole string.
    """
    read = formatted.select("conv_id", "formatted", parse_chats(F.col("formatted")).alias("turns"),
                            reply_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
