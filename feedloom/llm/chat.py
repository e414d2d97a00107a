"""Conversations as training windows of a chat template.

Running sums of turn tokens cut a conversation into windows at turn
boundaries. Every window repeats the system turn and as much of the turns
before it as its budget leaves room for. Only assistant turns that a window
is the first to hold are training targets, so each is learned once.

Everything is expressed with built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
BUDGET = 1_024
HISTORY = 256


def escape(text: Column) -> Column:
    r"""Text without control strings: <| becomes <\|, <\| becomes <\\|, ..."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def tokens(text: Column) -> Column:
    """Tokens of a turn, estimated: a quarter of its bytes plus its marks."""
    return F.ceil(F.octet_length(text) / 4) + 4


def format_conversations(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    r"""Windows of at most ``budget`` tokens beside the system turn.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not
    read. Turns are ordered by ``turn`` (nulls first), ties by role and text;
    repeated rows are turns of their own. A null role or text is empty, a
    null conv_id is a conversation like others. Returns ``conv_id``,
    ``window`` (ascending, not always consecutive), ``text``, ``repeated``
    (how many turns at the start of the text an earlier window holds) and
    ``targets``: (start, size) of the training targets in the text, in
    characters. A window is longer than the budget only if a single turn is
    longer than half of it; no turn is ever cut.
    """
    conversation = Window.partitionBy("conv_id")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), tokens(text).alias("tokens"))
    turns = turns.withColumn("place", F.row_number().over(conversation.orderBy("turn", "role", "text")))
    system = (F.col("place") == 1) & (F.col("role") == "system") & (F.count(F.lit(1)).over(conversation) > 1)
    turns = turns.withColumn("system", system)
    counted = F.when(F.col("system"), 0).otherwise(F.col("tokens"))
    turns = turns.withColumn("end", F.sum(counted).over(conversation.orderBy("place"))).withColumn("start", F.col("end") - counted)

    # New turns of a window start within the same half budget; the turns that
    # may still be repeated start at most two windows earlier.
    stride = budget // 2
    first = F.floor(F.col("start") / stride)
    head = F.concat(F.lit(START), F.regexp_replace(escape(F.col("role")), "\n", "<|n|>"), F.lit("\n"))
    turns = turns.select(
        "conv_id", "place", "system", "start", "end", first.alias("first"), F.length(head).alias("head"), F.length(escape(F.col("text"))).alias("size"),
        F.concat(head, escape(F.col("text")), F.lit(END)).alias("part"), (F.col("role") == "assistant").alias("answer"),
    )
    last = F.max("first").over(conversation)
    windows = turns.withColumn("until", F.when(F.col("system"), last).otherwise(F.least(last, F.col("first") + 2)))
    windows = windows.withColumn("window", F.explode(F.sequence("first", "until"))).withColumn("new", F.col("window") == F.col("first"))
    window = Window.partitionBy("conv_id", "window")
    fresh = F.col("new") & ~F.col("system")
    begins, ends = F.min(F.when(fresh, F.col("start"))).over(window), F.max(F.when(fresh, F.col("end"))).over(window)
    windows = windows.withColumn("begins", begins).withColumn("ends", ends).where(
        F.col("begins").isNotNull() & (F.col("new") | F.col("system") | (F.col("start") >= F.greatest(F.col("ends") - budget, F.col("begins") - history)))
    )
    before = F.coalesce(F.sum(F.length("part")).over(window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    target = F.when(F.col("new") & F.col("answer"), F.struct((before + F.col("head")).alias("start"), F.col("size").cast("bigint").alias("size")))
    parts = F.array_sort(F.collect_list(F.struct("place", "part", "target")))
    return (
        windows.withColumn("target", target).groupBy("conv_id", "window").agg(parts.alias("parts"), F.count_if(~F.col("new")).alias("repeated"))
        .select(
            "conv_id", "window", F.array_join("parts.part", "").alias("text"), "repeated",
            F.filter("parts.target", lambda t: t.isNotNull()).alias("targets"),
        )
    )


def read_conversations(windows: DataFrame) -> DataFrame:
    """What formatted windows hold, per conversation: ``turns`` (role, text)
    without repeats, ``learned`` (the texts under the targets, in order) and
    ``formatted_chars`` (characters of all windows)."""
    parts = F.slice(F.split("text", F.lit(r"<\|im_start\|>")), F.col("repeated").cast("int") + 2, F.length("text"))
    turns = F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.replace(F.substring_index(p, "\n", 1), F.lit("<|n|>"), F.lit("\n"))).alias("role"),
            unescape(F.substring(p, F.length(F.substring_index(p, "\n", 1)) + 2, F.length(p) - F.length(F.substring_index(p, "\n", 1)) - 1 - len(END))).alias("text"),
        ),
    )
    learned = F.transform("targets", lambda t: unescape(F.substring(F.col("text"), t["start"].cast("int") + 1, t["size"].cast("int"))))
    read = windows.select("conv_id", F.length("text").alias("chars"), F.struct("window", turns.alias("turns"), learned.alias("learned")).alias("w"))
    read = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"), F.sum("chars").alias("formatted_chars"))
    return read.select("conv_id", F.flatten("w.turns").alias("turns"), F.flatten("w.learned").alias("learned"), "formatted_chars")


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Sizes and digests of what formatted windows hold, to compare them with
    their source."""
    read = read_conversations(windows)
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), F.col("formatted_chars").cast("bigint").alias("formatted_chars"),
    )
