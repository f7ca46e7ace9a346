"""Format conversations as training text by a declarative template.

A finite-state machine over the roles checks the order of turns. The output
is a list of text segments, each with a flag that says whether the training
loss covers it. Control strings inside the texts are escaped, so the
formatted text can always be read back (:func:`read_turns`,
:func:`loss_text`).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and which orders are valid.

    A turn is ``open + role + opened + text + close``. ``follows`` maps a
    state of the machine, which is the role just seen, to the roles that may
    come next; ``""`` is the state before the first turn. A valid
    conversation ends in one of ``ends``. The loss covers the texts of the
    roles in ``learned``.

    ``close`` must not contain its first character twice, so that no end of a
    text can run into it. ``escape`` is one character that no control string
    contains.
    """

    open: str = "<turn "
    opened: str = ">"
    close: str = "</turn>"
    escape: str = "\\"
    learned: tuple[str, ...] = ("assistant",)
    ends: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })

    def codes(self) -> dict[str, str]:
        """Strings that may not appear inside a text, with their escapes. The
        escape character comes first when writing and last when reading."""
        return {self.escape: f"{self.escape}e", self.close: f"{self.escape}c", self.open: f"{self.escape}o",
                self.opened: f"{self.escape}d"}


def escaped(text: Column, template: ChatTemplate) -> Column:
    return reduce(lambda out, code: F.replace(out, F.lit(code[0]), F.lit(code[1])), template.codes().items(), text)


def unescaped(text: Column, template: ChatTemplate) -> Column:
    back = list(template.codes().items())[::-1]
    return reduce(lambda out, code: F.replace(out, F.lit(code[1]), F.lit(code[0])), back, text)


def valid_order(roles: Column, template: ChatTemplate) -> Column:
    """Whether the machine accepts the array ``roles``."""
    moves = {f"{state}\n{role}" for state, roles in template.follows.items() for role in roles}
    step = lambda state, role: F.when(F.concat(state, F.lit("\n"), role).isin(*moves), role).otherwise(F.lit("\nstuck"))
    return F.aggregate(roles, F.lit(""), step).isin(*template.ends)


def format_conversations(df: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation of ``df`` (``conv_id, turn, role, text``):
    ``segments`` (array of ``text`` and ``loss``; joined they are the
    formatted text) and ``valid`` (whether the order of roles is valid).

    Conversations of invalid order are formatted too; the caller decides about
    them. Null roles and texts count as empty ones, and a null ``conv_id`` is
    a conversation of its own. Turns of equal number follow each other by role
    and text, and repeated rows are repeated turns. Other columns are ignored.
    An empty table gives an empty result.
    """
    empty = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    turns = df.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", empty("role"), empty("text")))).alias("turns"))
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        part(F.concat(F.lit(template.open), escaped(t.role, template), F.lit(template.opened)), F.lit(False)),
        part(escaped(t.text, template), t.role.isin(*template.learned)),
        part(F.lit(template.close), F.lit(False)))))
    return turns.select("conv_id", segments.alias("segments"), valid_order(F.col("turns.role"), template).alias("valid"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (array of ``role`` and ``text``) written in a formatted text."""
    pieces = F.split(text, f"\\Q{template.close}\\E")
    turns = F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    start = len(template.open)

    def turn(piece: Column) -> Column:
        head = F.instr(piece, template.opened)
        role = F.substring(piece, F.lit(start + 1), head - 1 - start)
        body = F.substring(piece, head + len(template.opened), F.length(piece))
        return F.struct(unescaped(role, template).alias("role"), unescaped(body, template).alias("text"))

    return F.transform(turns, turn)


def loss_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text that the loss covers, in order and unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescaped(s.text, template)), "")


def conversation_digests(df: DataFrame) -> DataFrame:
    """Format conversations and report, read back from the formatted output,
    digests that show whether it is complete: ``n_turns``, ``turns_sha256``
    (of role, newline, text, newline per turn), ``loss_chars`` and
    ``loss_sha256`` (of the text under the loss) and ``formatted_chars``."""
    out = format_conversations(df).withColumn("formatted", formatted_text(F.col("segments")))
    out = out.withColumns({"read": read_turns(F.col("formatted")), "learned": loss_text(F.col("segments"))})
    lines = F.array_join(F.transform("read", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return out.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), digest(lines).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
