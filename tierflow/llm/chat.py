"""Chat formatting with prefix-target expansion.

Every assistant turn of a conversation becomes an example of its own: all turns
before it are context, and only its text is trainable. A conversation that does
not end with an assistant turn gives one more example without a trainable part,
so that no turn is lost.

A formatted turn reads `### role: text</turn>` and a line feed. A backslash
marks what belongs to a text or role: it stands before every backslash of the
original and inside every `### ` and `</turn>`, so neither can end a turn or
start one, and dropping the marks gives back the exact text.

Turns follow their number, then role and text; repeated rows stay. NULL texts
and roles count as empty, and rows without a conversation id form one conversation.
Other columns are not read. The text of an example grows with its context, so
the examples of a conversation of n turns hold up to n / 2 times its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>\n"

_CONTROL = r"(\\|(?<=#)#(?=# )|(?<=<)/(?=turn>))"
_CONTROL_IN_ROLE = r"(\\|:|(?<=#)#(?=# )|(?<=<)/(?=turn>))"
_TURN = r"(?s)^### ((?:[^\\:]|\\.)*): (.*)$"


def escaped(text: Column, control: str = _CONTROL) -> Column:
    """A text with a backslash in every control string."""
    return F.regexp_replace(text, control, r"\\$1")


def unescaped(text: Column) -> Column:
    """The text that `escaped` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def expand_replies(turns: DataFrame) -> DataFrame:
    """One example per assistant turn of `turns` (conv_id, turn, role, text).

    Columns: conv_id; example, counted from 1; text, the formatted context and
    reply; loss_start and loss_length, the code points of `text` (from 1) that
    are trainable; loss_length is NULL where an example has no reply.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(OPEN), escaped(role, _CONTROL_IN_ROLE), F.lit(": "))
    marked = turns.select("conv_id", "turn", role.alias("role"), head.alias("head"), escaped(text).alias("body"))
    talks = marked.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "body", "head"))).alias("turns"))
    last = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), last),
                    lambda i: (i == last) | (F.col("turns")[i - 1]["role"] == "assistant"))
    examples = talks.select("conv_id", "turns", F.posexplode(ends).alias("at", "end"))
    reply = F.col("turns")[F.col("end") - 1]
    context = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("end") - 1),
                                       lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), "")
    trained = reply["role"] == "assistant"
    return examples.select("conv_id", (F.col("at") + 1).alias("example"), context.alias("context"), reply.alias("reply"),
                           trained.alias("trained")).select(
        "conv_id", "example",
        F.concat("context", "reply.head", "reply.body", F.lit(CLOSE)).alias("text"),
        F.when(F.col("trained"), F.length("context") + F.length("reply.head") + 1).alias("loss_start"),
        F.when(F.col("trained"), F.length("reply.body")).alias("loss_length"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    parts = F.split(text, CLOSE, -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda t: F.struct(
        unescaped(F.regexp_extract(t, _TURN, 1)).alias("role"), unescaped(F.regexp_extract(t, _TURN, 2)).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of every conversation hold, read back from their texts.

    Columns: conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed
    per turn), loss_chars and loss_sha256 (of all trainable text in order),
    formatted_chars, n_examples.
    """
    trained = F.when(F.col("loss_length").isNotNull(),
                     F.struct("example", unescaped(F.expr("substring(text, loss_start, loss_length)")).alias("text")))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("last"),
        F.array_join(F.sort_array(F.collect_list(trained))["text"], "").alias("loss"),
        F.sum(F.length("text").cast("long")).alias("formatted_chars"),
        F.count(F.lit(1)).alias("n_examples"),
    ).withColumn("turns", read_turns(F.col("last")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars", "n_examples",
    )
