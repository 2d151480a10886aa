"""Formatting conversations for training, from a declarative template.

A template names the tag that marks turns, which roles may follow which, and
the roles whose texts are trained on.  A conversation becomes a list of text
segments, each with a flag that says whether it counts for the loss; the
segments' texts joined in order are the training text.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked and ordered.

    A turn reads ``<tag role>``, a line break, the text, ``</tag>`` and a line
    break.  ``follows`` maps each state (``start``, then the last role) to the
    roles allowed next; a conversation is valid if every turn is allowed and
    the last role is one of ``ends``.  ``trained`` roles' texts carry the loss.
    """

    tag: str = "turn"
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",),
        "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)
    trained: tuple[str, ...] = ("assistant",)

    @property
    def closing(self) -> str:
        return f"</{self.tag}>\n"


CHAT = ChatTemplate()


def escaped(text: Column, template: ChatTemplate) -> Column:
    """``text`` with a backslash put into everything that looks like a turn mark.

    ``</turn`` becomes ``<\\/turn``, and one that already holds backslashes gets
    one more, so that ``unescaped`` restores every text.
    """
    return F.regexp_replace(text, rf"<(\\*)(/?{template.tag})", r"<\\$1$2")


def unescaped(text: Column, template: ChatTemplate) -> Column:
    """The original of an escaped text."""
    return F.regexp_replace(text, rf"<\\(\\*)(/?{template.tag})", r"<$1$2")


def _turn_order_holds(roles: Column, template: ChatTemplate) -> Column:
    """Run the template's state machine over an array of roles."""
    steps = [(f"{state} {role}", role) for state, after in template.follows.items()
             for role in after]
    moves = F.create_map(*[F.lit(part) for step in steps for part in step])
    end = F.aggregate(roles, F.lit("start"), lambda state, role: F.coalesce(
        F.try_element_at(moves, F.concat(state, F.lit(" "), role)), F.lit("(not allowed)")))
    return end.isin(*template.ends)


def format_conversations(conversations: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """``conv_id, valid, segments`` for each conversation.

    ``conversations`` has ``conv_id, turn, role, text`` (others are ignored).
    Turns are ordered by ``turn`` (NULL first), ties by role and text; repeated
    rows stay.  A NULL text or role counts as empty; rows with a NULL
    ``conv_id`` form one conversation.  ``segments`` is an array of ``text,
    loss``.  Conversations in a wrong turn order are formatted too, with
    ``valid`` false.  A conversation is one row of the result and so has to fit
    into one task; an empty table gives no rows.
    """
    turns = F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))))

    def segments(turn: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(F.concat(F.lit(f"<{template.tag} "), F.url_encode(turn["role"]), F.lit(">\n")),
                  F.lit(False)),
            piece(escaped(turn["text"], template), turn["role"].isin(*template.trained)),
            piece(F.lit(template.closing), F.lit(False)))

    return (conversations.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", _turn_order_holds(F.col("turns.role"), template).alias("valid"),
                    F.flatten(F.transform("turns", segments)).alias("segments")))


def training_text(segments: Column) -> Column:
    """The text that a formatted conversation trains on."""
    return F.array_join(segments["text"], "")


def parsed_turns(text: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns (``role, text``) read back from a training text."""
    marked = F.split(text, template.closing)

    def turn(piece: Column) -> Column:
        header = F.instr(piece, "\n")
        role = F.substr(piece, F.lit(len(template.tag) + 3), header - len(template.tag) - 4)
        return F.struct(F.url_decode(role).alias("role"),
                        unescaped(F.substr(piece, header + 1), template).alias("text"))

    return F.transform(F.slice(marked, 1, F.size(marked) - 1), turn)


def loss_text(segments: Column, template: ChatTemplate = CHAT) -> Column:
    """All text under the loss, unescaped and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescaped(s["text"], template)), "")


def chat_digests(conversations: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Sizes and SHA-256 digests of what each formatted conversation reads back as."""
    texts = (format_conversations(conversations, template)
             .select("conv_id", "valid", training_text(F.col("segments")).alias("formatted"),
                     loss_text(F.col("segments"), template).alias("loss"))
             .withColumn("turns", parsed_turns(F.col("formatted"), template)))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return texts.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
