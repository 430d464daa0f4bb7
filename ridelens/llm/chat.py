"""Turn conversations into training examples, one per assistant reply.

Every example is the conversation up to and including one reply, as text with
marked turns; only the reply itself is trained on.  Control strings inside the
turns are escaped, so that a text cannot end its turn or open another, and the
escape can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, END = "<|im_start|>", "<|im_end|>\n"

#: What follows ``<`` or ``[`` in a control string: ``<|name|>``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``, ``<<SYS>>``.
CONTROL = r"(?=\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    """Put one more backslash behind the first character of every control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1$2\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``example``, ``text``, ``loss_start`` and ``loss_end``.

    ``example`` is the index of the example's last turn.  The loss covers the
    code points from ``loss_start`` up to ``loss_end``: the escaped reply.  Turns
    after the last reply make one more example with an empty loss, so that no
    text is lost.  Turns go by number, those without one first, equal numbers
    by role and text; repeated rows all count.  A null role or text is empty.
    The text of one conversation must fit in one task.
    """
    head = F.concat(F.lit(START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    turn = F.struct(
        "turn",
        head.alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
        F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("reply"),
    )
    whole = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    formatted = F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END)))
    examples = (
        whole.select("conv_id", formatted.alias("formatted"), F.posexplode("turns").alias("example", "last"))
        .filter(F.col("last.reply") | (F.col("example") == F.size("formatted") - 1))
        .select(
            "conv_id",
            "example",
            "last",
            F.array_join(F.slice("formatted", F.lit(1), F.col("example") + 1), "").alias("text"),
        )
    )
    loss_end = F.char_length("text") - F.when(F.col("last.reply"), len(END)).otherwise(0)
    loss_chars = F.when(F.col("last.reply"), F.char_length("last.body")).otherwise(0)
    return examples.select(
        "conv_id", "example", "text", (loss_end - loss_chars).alias("loss_start"), loss_end.alias("loss_end")
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, what the examples hold once parsed and unescaped.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, text, each ended by
    a line break), ``loss_chars`` and ``loss_sha256`` (all text under the loss,
    in order) and ``formatted_chars`` (of all examples together).
    """
    loss = F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"),
        F.array_sort(F.collect_list(F.struct("example", unescape(loss).alias("loss")))).alias("losses"),
        F.sum(F.char_length("text")).alias("formatted_chars"),
    )

    def turn(piece: Column) -> Column:
        line = F.instr(piece, "\n")
        role = F.substring(piece, F.lit(len(START) + 1), line - len(START) - 1)
        body = F.substring(piece, line + 1, F.char_length(piece))
        return F.concat(F.url_decode(role), F.lit("\n"), unescape(body), F.lit("\n"))

    # The text ends with an end mark, so the last piece is empty.
    pieces = F.split("text", END.replace("|", r"\|"))
    turns = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)
    lost = F.array_join(F.transform("losses", lambda x: x["loss"]), "")
    parsed = whole.select("conv_id", turns.alias("turns"), lost.alias("loss"), "formatted_chars")
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
