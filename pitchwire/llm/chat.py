"""Format conversations as training texts of bounded length.

Prefix sums of token counts lay every turn in a cell of fixed width, and the
turns that lie wholly in one cell make one window; a turn across two cells
makes a window of its own. So windows end at turns and none outgrows its
budget, unless a single turn or a very long system turn does. Each window starts with the conversation's
system turn and as much of the turns before as a history budget allows.
Loss spans mark the assistant texts that a window shows for the first time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """Texts as they stand between markers: ``<|``, which starts every
    marker, gets a backslash inside, and one more if it has some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def count_tokens(text: Column) -> Column:
    """Words and single marks; tokenizers give somewhat more."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]"))


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """Training windows of ``turns`` (``conv_id, turn, role, text``):
    ``conv_id, window, text, loss, n_repeated, n_turns``.

    ``loss`` lists spans (``start, length`` in characters of ``text``) and
    holds every assistant text of a conversation once. The first
    ``n_repeated`` turns of a window stand in earlier ones already. Budgets
    count tokens, markers included; a long system turn leaves less history. If
    it takes over three quarters of the budget, windows hold up to a quarter
    of the budget besides it. Null texts and roles are empty; rows
    without a ``conv_id`` are one conversation. Turns with the same number
    follow by role and text, repeated rows stay. Other columns are not read.
    """
    role, text = escape(F.coalesce("role", F.lit(""))), escape(F.coalesce("text", F.lit("")))
    rows = turns.select("conv_id", "turn", "role", "text").withColumns(
        {
            "head": F.concat(F.lit(TURN), role, F.lit(TEXT)),
            "body": text,
            "tokens": count_tokens(F.coalesce("text", F.lit(""))) + 4,
        }
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    length = F.char_length("head") + F.char_length("body") + len(END)
    rows = rows.withColumns(
        {
            "pos": F.row_number().over(order),
            "at": F.coalesce(F.sum("tokens").over(before), F.lit(0)),
            "char": F.coalesce(F.sum(length).over(before), F.lit(0)),
            "system": F.first(F.when(F.col("role") == "system", F.col("tokens")).otherwise(0)).over(order),
        }
    )
    room = F.greatest(budget - F.col("system"), F.lit(max(budget // 4, 2)))
    rows = rows.withColumn("room", room).withColumn("past", F.greatest(F.least(F.lit(history), F.expr("room div 2")), F.lit(1)))
    first_cell, last_cell = F.expr("at div width"), F.expr("(at + tokens - 1) div width")
    rows = rows.withColumn("width", F.col("room") - F.col("past")).withColumn("window", 2 * first_cell + (first_cell != last_cell).cast("int"))
    together = Window.partitionBy("conv_id", "window")
    # The range of a window is fixed, so positions are scaled to it.
    recent = Window.partitionBy("conv_id").orderBy(F.col("at") * history / F.col("past")).rangeBetween(-history, 0)
    rows = rows.withColumns({"first": F.min("pos").over(together), "last": F.max("pos").over(together), "from": F.min("pos").over(recent)})

    turn = F.struct(
        *["pos", "window", "first", "last", "from", "char", (F.col("role") == "system").alias("is_system")],
        (F.col("role") == "assistant").alias("is_target"),
        F.char_length("head").alias("head"),
        F.char_length("body").alias("body"),
        F.concat("head", "body", F.lit(END)).alias("piece"),
    )
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def window(start: Column) -> Column:
        top = F.get("turns", F.lit(0))
        extra = F.when((start["from"] > 1) & top["is_system"], top["piece"]).otherwise(F.lit(""))
        shown = F.slice("turns", start["from"], start["last"] - start["from"] + 1)
        new = F.slice("turns", start["first"], start["last"] - start["first"] + 1)
        shift = F.char_length(extra) - F.get("turns", start["from"] - 1)["char"]
        return F.struct(
            start["window"].alias("window"),
            F.concat(extra, F.array_join(F.transform(shown, lambda x: x["piece"]), "")).alias("text"),
            F.transform(
                F.filter(new, lambda x: x["is_target"]),
                lambda x: F.struct((x["char"] + shift + x["head"]).cast("int").alias("start"), x["body"].alias("length")),
            ).alias("loss"),
            (start["first"] - start["from"] + (F.char_length(extra) > 0).cast("int")).alias("n_repeated"),
            (start["last"] - start["first"] + 1).alias("n_turns"),
        )

    starts = F.filter("turns", lambda x: x["pos"] == x["first"])
    return whole.select("conv_id", F.explode(F.transform(starts, window)).alias("w")).select("conv_id", "w.*")


def read_windows(windows: DataFrame) -> DataFrame:
    """The conversations that formatted windows hold: ``conv_id, turns``
    (``role, text``, repeats left out) and ``targets``, the texts under the
    loss spans, in order."""
    parts = F.slice(F.split("text", F.lit(r"<\|turn\|>")), F.col("n_repeated") + 2, F.greatest("n_turns", F.lit(1)))
    turns = F.transform(
        parts,
        lambda x: F.struct(
            unescape(F.substring_index(x, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(x, TEXT, -1), END, 1)).alias("text"),
        ),
    )
    targets = F.transform("loss", lambda x: unescape(F.substring(F.col("text"), x["start"] + 1, x["length"])))
    read = windows.select("conv_id", F.struct("window", turns.alias("turns"), targets.alias("targets"), F.char_length("text").alias("chars")).alias("w"))
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"))
    return whole.select(
        "conv_id",
        F.flatten("w.turns").alias("turns"),
        F.flatten("w.targets").alias("targets"),
        F.aggregate("w.chars", F.lit(0).cast("long"), lambda total, x: total + x).alias("formatted_chars"),
    )


def format_report(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: per conversation its turns
    and loss texts as digests, and how long the formatted windows are."""
    told = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    learnt = F.array_join("targets", "")
    return read_windows(format_windows(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.char_length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        "formatted_chars",
    )
