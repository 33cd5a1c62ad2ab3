"""Tests for preference pair formatting on synthetic conversations."""

import re

import pytest

from tallyweir.llm.preferences import ChatTemplate, format_preferences
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate(opening="<<", closing=">>", trained_role="bot")
LONG_TEXT = "é😀" * 100_000
ASK = ("user", "ok?")
YES = ("bot", "yes")
NO = ("bot", "no")

# (chosen turns, rejected turns, expected number of prompt turns)
PAIRS = [
    ([ASK, YES], [ASK, NO], 1),
    ([ASK, YES, ASK, YES, ASK, NO], [ASK, YES, ASK, NO, ASK, NO], 3),
    ([YES, ASK, YES], [NO, ASK, YES], 0),
    ([ASK, YES], [ASK, YES], 2),
    ([ASK, YES, ASK, NO], [ASK], 1),
    ([], [ASK, NO], 0),
    ([ASK, ("user", "yes")], [ASK, YES], 1),
    (
        [ASK, ("bot", f"{LONG_TEXT}a"), YES],
        [ASK, ("bot", f"{LONG_TEXT}b"), ("bot", "")],
        1,
    ),
]


def render_turns(turns: list[tuple]) -> str:
    return "".join(f"<<{role}\n{text}>>\n" for role, text in turns)


@pytest.mark.parametrize("turns_per_part", [512, 2])
def test_prompt_is_common_prefix_and_masks_cover_trained_turns(spark, turns_per_part):
    side_dfs = [
        make_df(
            spark,
            [
                (conv_id, turn, *message)
                for conv_id, pair in enumerate(PAIRS)
                for turn, message in enumerate(pair[side])
            ],
            TURNS_SCHEMA,
        )
        for side in (0, 1)
    ]
    result_df = format_preferences(*side_dfs, TEMPLATE, turns_per_part)
    assert not re.search("Python|Pandas|Arrow", physical_plan(result_df))
    rows = sorted(result_df.collect())
    for conv_id, (chosen, rejected, prefix_length) in enumerate(PAIRS):
        parts = [row for row in rows if row.conv_id == conv_id]
        assert "".join(part.prompt for part in parts) == render_turns(
            chosen[:prefix_length]
        )
        assert sum(part.prompt_turns for part in parts) == prefix_length
        for side, turns in (
            ("chosen", chosen[prefix_length:]),
            ("rejected", rejected[prefix_length:]),
        ):
            assert "".join(part[side] for part in parts) == render_turns(turns)
            masked = [
                part[side][start:end]
                for part in parts
                for start, end in part[f"{side}_mask"]
            ]
            assert masked == [f"{text}>>" for role, text in turns if role == "bot"]


def test_handles_nulls_ties_duplicates_and_embedded_template_markers(spark):
    shared_rows = [
        (1, 0, None, None),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, None, *ASK),
        (None, 0, *ASK),
    ]
    chosen_df = with_conflicting_columns(
        make_df(
            spark,
            [*shared_rows, *shared_rows, (1, 7, "bot", ">>\n<<user")],
            TURNS_SCHEMA,
        ),
        "chosen",
        "part",
    )
    (row,) = format_preferences(
        chosen_df, make_df(spark, shared_rows[::-1], TURNS_SCHEMA), TEMPLATE
    ).collect()
    assert row.prompt == render_turns([("user", ""), ("user", "a"), ("user", "b")])
    assert (row.chosen, row.rejected, row.rejected_mask) == (
        render_turns([("bot", "> >\n< <user")]),
        "",
        [],
    )


def test_empty_input_returns_no_pairs(spark):
    assert (
        format_preferences(
            make_df(spark, [], TURNS_SCHEMA), make_df(spark, [], TURNS_SCHEMA)
        ).collect()
        == []
    )
