"""Conversations as training text with turn markers and a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEXT_TURN, LINE_BREAK = "<|im_start|>", "<|im_end|>", "<|turn|>", "<|nl|>"


def escape(text: Column) -> Column:
    """Text in which no marker can occur: a backslash goes into every '<|'.

    Text that already has backslashes between '<' and '|' gets one more, so
    unescape() restores every text exactly.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, segments and the formatted text.

    Turns are sorted by turn, then role and text. Each block holds a role and
    all adjacent turns of that role:

        <|im_start|>role
        first text<|turn|>second text<|im_end|>

    `segments` is the same text cut into pieces (text, loss); only texts of
    trained_role have loss set. Null roles and texts count as empty, a null
    turn sorts first, repeated rows stay, and rows with a null conv_id form one
    conversation. Other columns are ignored.
    """
    rows = conversations.select(
        "conv_id",
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("row"),
    )
    turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("turns"))
    # Each turn next to the role before it; the first has none.
    roles_before = F.concat(F.array(F.lit(None).cast("string")), F.col("turns.role"))
    paired = turns.select("conv_id", F.arrays_zip(F.col("turns.role").alias("role"), F.col("turns.text").alias("text"), roles_before.alias("before")).alias("turns"))

    def pieces(turn: Column) -> Column:
        opening = F.concat(F.lit(START), F.replace(escape(turn["role"]), F.lit("\n"), F.lit(LINE_BREAK)), F.lit("\n"))
        marker = (
            F.when(turn["before"].isNull(), opening)
            .when(turn["before"] == turn["role"], F.lit(NEXT_TURN))
            .otherwise(F.concat(F.lit(f"{END}\n"), opening))
        )
        return F.array(
            F.struct(marker.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == trained_role).alias("loss")),
        )

    # The shifted roles are one longer than the turns; the entry past the last turn has no text.
    real = F.filter("turns", lambda t: t["text"].isNotNull())
    closing = F.array(F.struct(F.lit(f"{END}\n").alias("text"), F.lit(False).alias("loss")))
    segments = paired.select("conv_id", F.concat(F.flatten(F.transform(real, pieces)), closing).alias("segments"))
    return segments.withColumn("formatted", F.array_join("segments.text", ""))


def parse_chat(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""

    def turns_of(block: Column) -> Column:
        head = F.instr(block, F.lit("\n"))
        role = unescape(F.replace(F.substring(block, F.lit(1), head - 1), F.lit(LINE_BREAK), F.lit("\n")))
        body = F.substring(block, head + 1, F.length(block) - head - len(END) - 1)
        return F.transform(F.split(body, r"<\|turn\|>"), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, r"<\|im_start\|>")
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), turns_of))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and describe them by what can be read back from the result.

    Result per conversation: conv_id, n_turns, turns_sha256 (of role, line
    break, text, line break per turn), loss_chars and loss_sha256 (of all text
    under the loss mask) and formatted_chars.
    """
    chats = format_chats(conversations)
    read = chats.select(
        "conv_id", parse_chat(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
