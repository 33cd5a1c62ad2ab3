"""Format preference pairs for training, using only built-in DataFrame functions.

The longest common prefix of turns in the chosen and rejected conversations is rendered once, as the prompt. The
remaining turns on each side form its completion, with a character-level loss mask.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")


class ChatTemplate(NamedTuple):
    """A template that renders each turn as ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    default_role: str = "user"


def _escape_markers(value: Column, template: ChatTemplate) -> Column:
    """Escape template markers by inserting a space, so that message content can't inject extra turns."""
    for marker in (template.opening, template.closing):
        value = F.replace(value, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
    return value


def _messages(
    turns: DataFrame, side: str, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    role = _escape_markers(
        F.coalesce("role", F.lit(template.default_role)), template
    ).alias("role")
    text = _escape_markers(F.coalesce("text", F.lit("")), template).alias("text")
    return turns.filter("conv_id IS NOT NULL AND turn IS NOT NULL").select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_part).alias("part"),
        F.struct("turn", role, text).alias(side),
    )


def _sorted_messages(side: str) -> Column:
    """Collect one side's deduplicated messages in turn order and drop the turn numbers."""
    return F.transform(
        F.sort_array(F.collect_set(side)), lambda message: message.dropFields("turn")
    ).alias(side)


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    opening = F.lit(template.opening)
    closing = F.lit(f"{template.closing}\n")
    turns = F.transform(
        messages,
        lambda turn: F.concat(
            opening, turn["role"], F.lit("\n"), turn["text"], closing
        ),
    )
    return F.array_join(turns, "")


def _mask(messages: Column, template: ChatTemplate) -> Column:
    """Return the rendered ``(start, end)`` offsets of each ``trained_role`` text, including its closing marker."""

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["at"] + len(template.opening) + F.length(message["role"]) + 1
        end = start + F.length(message["text"]) + len(template.closing)
        extended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["role"] == template.trained_role, extended).otherwise(
            acc["spans"]
        )
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    initial_acc = F.expr(
        "struct(0L AS at, CAST(array() AS array<struct<start: bigint, end: bigint>>) AS spans)"
    )
    return F.aggregate(messages, initial_acc, accumulate_spans)["spans"]


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
) -> DataFrame:
    """Pair two tables of ``conv_id, turn, role, text`` by ``conv_id`` and render the prompt and completions.

    The result contains ``prompt``, its turn count ``prompt_turns``, the completions ``chosen`` and ``rejected``, and
    their loss masks ``chosen_mask`` and ``rejected_mask``. Masks are end-exclusive code point spans covering the
    trained role's text and closing markers. There is one row per ``part`` of ``turns_per_part`` turn numbers, so no
    conversation has to fit in a single task. Concatenate the parts in order to get the full prompt and completions.
    Turn numbering must place corresponding turns of both sides in the same part.

    Turns are compared by role and full text. Rows are deduplicated, and ties in ``turn`` are broken by role and text.
    Null text is treated as empty and a null role as the default role. Rows with a null ``conv_id`` or ``turn`` are
    dropped. A side that is missing or ends early has an empty completion, and identical sides produce only a prompt.
    Other columns are ignored, and empty inputs produce no rows.
    """
    sides = [
        _messages(turns, side, template, turns_per_part)
        for turns, side in zip((chosen, rejected), SIDES)
    ]
    parts = (
        sides[0]
        .unionByName(sides[1], allowMissingColumns=True)
        .groupBy("conv_id", "part")
        .agg(*map(_sorted_messages, SIDES))
    )
    # Run the window over a single flag per part to avoid reshuffling the message text.
    prior_parts = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flags = parts.select(
        "conv_id", "part", (F.col("chosen") != F.col("rejected")).alias("differs")
    )
    forked = flags.select(
        "conv_id", "part", F.max("differs").over(prior_parts).alias("has_forked")
    ).filter("has_forked")

    turn_matches = F.array_append(
        F.zip_with("chosen", "rejected", lambda left, right: left.eqNullSafe(right)),
        False,
    )
    prefix_length = (
        F.when(F.col("has_forked"), 0)
        .otherwise(F.array_position(turn_matches, False) - 1)
        .cast("int")
    )
    joined = parts.join(forked, ["conv_id", "part"], "left").withColumn(
        "prompt_turns", prefix_length
    )
    completions = {
        side: F.slice(side, F.col("prompt_turns") + 1, F.size(side)) for side in SIDES
    }
    return joined.select(
        "conv_id",
        "part",
        "prompt_turns",
        _render_messages(F.slice("chosen", 1, F.col("prompt_turns")), template).alias(
            "prompt"
        ),
        *(_render_messages(completions[side], template).alias(side) for side in SIDES),
        *(_mask(completions[side], template).alias(f"{side}_mask") for side in SIDES),
    )
