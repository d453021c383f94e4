"""Chat formatting with prefix-target expansion: every assistant turn becomes its own training example.

An example holds all turns before its reply as context, and only the reply is trainable. Turns are marked by header and
end strings. Where a text holds such a string, or another control string, a backslash goes behind its first character;
a string that already has backslashes there gets one more, so the texts can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|start_header_id|>", "<|end_header_id|>", "<|eot_id|>"
#: Strings that a model or its tokenizer may take for control tokens.
CONTROLS = (ROLE, TEXT, END, "<|begin_of_text|>", "<|end_of_text|>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
CONTROLS += ("<s>", "</s>", "<unk>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_REST = "|".join(sorted({f"\\Q{c[1:]}\\E" for c in CONTROLS}))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*+)(?={_REST})", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)\\(?={_REST})", "$1")


def examples(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row (id_col, example, text, loss_start, loss_length, last) for each assistant turn.

    text is the marked conversation up to and with the reply; the loss covers loss_length characters (code points) from
    loss_start on. Turns after the last reply, or a conversation without one, give a last example without loss, so that
    every turn is in some example. Turns count in order of turn, role and text, with nulls first; a null role or text is
    empty; repeated rows are turns of their own; rows without a conversation id form one.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    turn = F.struct(F.col(turn_col).alias("at"), role.alias("role"), escaped(text).alias("text"))
    marked = lambda t: F.concat(F.lit(ROLE), escaped(t["role"]), F.lit(TEXT), t["text"], F.lit(END))
    talks = turns.groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    talks = talks.withColumn("marked", F.transform("turns", marked))
    replies = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == F.size("turns")))
    target = F.element_at("turns", F.col("upto"))
    loss = F.when(target["role"] == "assistant", F.length(target["text"])).otherwise(0)
    whole = F.array_join(F.slice("marked", F.lit(1), F.col("upto")), "")
    return (
        talks.select(id_col, "turns", "marked", F.posexplode(replies).alias("example", "upto"))
        .select(id_col, "example", whole.alias("text"), loss.alias("loss_length"), (F.col("upto") == F.size("turns")).alias("last"))
        .withColumn("loss_start", F.length("text") - len(END) - F.col("loss_length"))
        .select(id_col, "example", "text", "loss_start", "loss_length", "last")
    )


def loss_text(text: Column, start: Column, length: Column) -> Column:
    """The trainable text of an example, as it was before formatting."""
    return unescaped(F.substring(text, start + 1, length))


def turns_of(text: Column) -> Column:
    """The turns of an example's text as array<struct<role, text>>, as they were before formatting."""
    parts = F.split(text, rf"\Q{ROLE}\E|\Q{END}\E(?:\Q{ROLE}\E|$)")
    turn = lambda p: F.struct(unescaped(F.substring_index(p, TEXT, 1)).alias("role"), unescaped(F.substring_index(p, TEXT, -1)).alias("text"))
    return F.transform(F.filter(parts, lambda p: p != ""), turn)
