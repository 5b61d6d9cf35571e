"""Chat conversations as training windows with a loss mask, in Spark expressions only.

A window holds the conversation's system turn, some repeated history, and new turns. Running
sums of turn tokens place every turn in a span of the conversation; a turn that starts
shortly before a span is repeated there as history. Only new assistant turns carry loss, so
over all windows each is learned once.

A turn reads `<|turn|>role<|text|>text<|end|>`. Inside roles and texts a backslash is
doubled and `<|` becomes `<\\|`, so no text can imitate a marker and all are restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# A token is taken as a run of letters or digits, or one other visible character.
TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(
    turns: DataFrame, budget: int = 1024, history: int = 128, conversation: str = "conv_id",
    turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """One row per window: (conv_id, window, text, repeated_turns, loss, tokens).

    `loss` lists (start, length) in characters of the window's text; `repeated_turns` counts
    the leading turns that an earlier window already held. A first turn of role `system`
    opens every window. A window stays within `budget` tokens unless its longest turn, the
    system turn and twice the history do not fit together; turns are never cut.

    Null roles and texts are empty. Turns of one number are ordered by role and text;
    repeated rows are repeated turns. Rows without a conversation form one conversation.
    Other columns are ignored; an empty table gives no windows.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole = Window.partitionBy("conv_id")
    rows = turns.select(
        F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("tokens", F.regexp_count("text", F.lit(TOKEN)).cast("long")).withColumn(
        "place", F.row_number().over(in_order))
    rows = rows.withColumn("head", (F.col("place") == 1) & (F.col("role") == "system"))
    rows = rows.withColumn("body", F.when(F.col("head"), 0).otherwise(F.col("tokens")))
    rows = rows.withColumns({
        "start": F.sum("body").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("body"),
        "system": F.max(F.when(F.col("head"), F.col("text"))).over(whole),
        "stride": F.greatest(
            F.lit(budget - history) - F.max("body").over(whole)
            - F.coalesce(F.max(F.when(F.col("head"), F.col("tokens"))).over(whole), F.lit(0)),
            F.lit(max(history, 1))),
    })
    span = F.floor(F.col("start") / F.col("stride"))
    again = ~F.col("head") & ((span + 1) * F.col("stride") <= F.col("start") + history)
    placed = rows.withColumn("copy", F.explode(F.filter(F.array(
        F.struct(span.alias("window"), F.lit(True).alias("new")),
        F.when(again, F.struct((span + 1).alias("window"), F.lit(False).alias("new")))), lambda c: c.isNotNull())))
    opening = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    body = escape(F.col("text"))
    learned = F.col("copy.new") & (F.col("role") == "assistant")
    windows = placed.groupBy("conv_id", F.col("copy.window").alias("window")).agg(
        F.array_sort(F.collect_list(F.struct(
            "place", F.concat(opening, body, F.lit(END)).alias("text"), F.char_length(opening).alias("skip"),
            F.char_length(body).alias("size"), learned.alias("learned")))).alias("turns"),
        F.count(F.when(~F.col("copy.new"), 1)).alias("repeated"), F.count(F.when(F.col("copy.new"), 1)).alias("new"),
        F.sum("tokens").alias("tokens"), F.max("system").alias("system"),
    ).where("new > 0")
    # The first window has the system turn among its own turns.
    repeats_system = F.col("system").isNotNull() & (F.col("window") > 0)
    head = F.when(repeats_system, F.concat(
        F.lit(TURN + "system" + TEXT), escape(F.col("system")), F.lit(END))).otherwise("")
    windows = windows.withColumn("head_text", head)
    found = F.aggregate(
        "turns",
        F.struct(F.char_length("head_text").alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss")),
        lambda seen, t: F.struct(
            (seen["at"] + F.char_length(t["text"])).alias("at"),
            F.when(t["learned"], F.concat(seen["loss"], F.array(F.struct(
                (seen["at"] + t["skip"]).alias("start"), t["size"].alias("length"))))).otherwise(seen["loss"]).alias("loss")),
        lambda seen: seen["loss"])
    return windows.select(
        "conv_id", "window", F.concat("head_text", F.array_join("turns.text", "")).alias("text"),
        (F.col("repeated") + repeats_system.cast("int")).alias("repeated_turns"), found.alias("loss"),
        (F.col("tokens") + F.when(repeats_system, F.regexp_count("system", F.lit(TOKEN))).otherwise(0)).alias("tokens"))


def read_windows(windows: DataFrame) -> DataFrame:
    """(conv_id, window, turns, learned): each window's new turns and learned texts, restored."""
    parts = F.split("text", r"<\|turn\|>")
    new = F.slice(parts, F.col("repeated_turns") + 2, F.size(parts))
    turns = F.transform(new, lambda t: F.struct(
        unescape(F.substring_index(t, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text")))
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    return windows.select("conv_id", "window", turns.alias("turns"), learned.alias("learned"),
                          F.char_length("text").alias("chars"))


def summarize_windows(windows: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of what its windows hold, read back from them.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars): the digests
    cover role, line break, text, line break per turn, and the joined learned texts.
    """
    read = read_windows(windows).select(
        "conv_id", "window", "chars", F.size("turns").alias("n"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("all"),
        F.array_join("learned", "").alias("learned"))
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window", "all", "learned"))).alias("parts"))
    learned = F.array_join("parts.learned", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("parts.all", ""), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
