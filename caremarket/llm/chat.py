"""Chat conversations as training examples, one for each assistant reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|nl|>"


def escape(text: Column) -> Column:
    r"""Text in which no control string can begin: ``<|`` gets a backslash inside, as does ``<\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _head(role: Column) -> Column:
    return F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(LINE)), F.lit("\n"))


def reply_examples(conversations: DataFrame) -> DataFrame:
    """Explode every assistant turn into an example: all turns before it, then the reply.

    Returns conv_id, example (from 1), text, loss_start and loss_end. Only the
    characters from loss_start up to loss_end, the reply's own text, are to be
    trained on. Turns behind the last reply come as one more example without a
    loss span, so the examples hold every turn.

    Turns are ordered by number, then role and text; repeated rows are turns of
    their own. A NULL text or role is empty, and rows without a conv_id form
    one conversation. Each example repeats its context, so the output of a
    conversation grows with the square of its turns.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    rendered = F.transform("turns", lambda t: F.concat(_head(t.role), escape(t.text), F.lit(f"{END}\n")))
    numbers = F.sequence(F.lit(1), F.size("turns"))
    targets = F.filter(numbers, lambda i: (F.element_at("turns", i).role == "assistant") | (i == F.size("turns")))
    examples = turns.select("conv_id", "turns", rendered.alias("rendered"), F.posexplode(targets).alias("at", "last"))
    context = F.array_join(F.slice("rendered", F.lit(1), F.col("last") - 1), "")
    target = F.element_at("turns", F.col("last"))
    start = F.char_length(context) + F.char_length(_head(F.lit("assistant")))
    replied = target.role == "assistant"
    return examples.select(
        "conv_id", (F.col("at") + 1).alias("example"),
        F.array_join(F.slice("rendered", F.lit(1), F.col("last")), "").alias("text"),
        F.when(replied, start).alias("loss_start"),
        F.when(replied, start + F.char_length(escape(target.text))).alias("loss_end"))


def read_examples(examples: DataFrame) -> DataFrame:
    """Read conversations back from their examples.

    Returns conv_id, turns (array of role and text, from the longest example),
    replies (the text under each loss span, in order) and chars, the length of
    all examples together.
    """
    reply = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.sum(F.char_length("text")).alias("chars"),
        F.array_sort(F.collect_list(F.when(F.col("loss_start").isNotNull(), F.struct("example", reply.alias("text"))))
                     ).alias("replies"))

    def parse(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        size = F.char_length(turn) - F.char_length(role) - 1 - len(END) - 1
        return F.struct(unescape(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"),
                        unescape(F.substring(turn, F.char_length(role) + 2, size)).alias("text"))
    cut = F.split("text", r"<\|im_start\|>")
    return whole.select("conv_id", F.transform(F.slice(cut, F.lit(2), F.size(cut) - 1), parse).alias("turns"),
                        F.col("replies.text").alias("replies"), "chars")
