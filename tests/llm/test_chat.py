"""Tests for chat template round trips and turn order validation. All turns are synthetic."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import LONG_TEXT
from tests.support import create_df, fuzz_settings, collect_tuples
from tillhouse.llm.chat import (
    DEFAULT_TEMPLATE,
    format_conversations,
    formatted_text,
    loss_text,
    parse_turns,
)

EDGE_CASE_FRAGMENTS = [
    *DEFAULT_TEMPLATE.role_controls,
    "␛",
    "␛0;",
    "1;",
    "<|im_",
    "end|>",
    "<",
    "s>",
    "\\",
    "$1",
    "é",
    " ",
]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=8).map("".join)


def create_turns_df(spark, rows):
    turns_df = create_df(
        spark, rows, conv_id="bigint", turn="bigint", role="string", text="string"
    )
    return turns_df.withColumns(
        {name: F.lit(name) for name in ("part", "place", "turns", "segments", "valid")}
    )


@settings(fuzz_settings, max_examples=3)
@given(
    st.lists(
        st.tuples(st.sampled_from(["user", "assistant"]) | TEXTS, TEXTS),
        min_size=150,
        max_size=150,
    )
)
def test_arbitrary_roles_and_texts_round_trip_across_parts(spark, turns):
    turns_df = create_turns_df(
        spark, [(1, i, *turn) for i, turn in reversed(list(enumerate(turns)))]
    )
    parts_df = format_conversations(turns_df, turns_per_part=7)
    merged_df = parts_df.agg(
        F.flatten(
            F.sort_array(F.collect_list(F.struct("part", "segments")))["segments"]
        ).alias("all")
    )
    text_col = formatted_text(F.col("all"))
    formatted, parsed, target_text = merged_df.select(
        text_col, parse_turns(text_col), loss_text(F.col("all"))
    ).first()
    assert list(map(tuple, parsed)) == turns
    assert target_text == "".join(
        content for role, content in turns if role == "assistant"
    )
    assert [
        formatted.count(marker) for marker in ("<s>", "<|im_end|>", "</s>", "[INST]")
    ] == [1, len(turns), 1, 0]


@pytest.mark.parametrize("turns_per_part", [1, 256])
def test_state_machine_finds_first_out_of_order_turn(spark, turns_per_part):
    expected = {
        "system user assistant tool assistant": (True, None, True),
        "user assistant user": (True, None, False),
        "assistant user": (False, 0, False),
        "user assistant system user user": (False, 2, False),
        "user narrator assistant": (False, 1, False),
    }
    rows = [
        (conv_id, *turn, "x")
        for conv_id, roles in enumerate(expected)
        for turn in enumerate(roles.split())
    ]
    result_df = format_conversations(
        create_turns_df(spark, rows), turns_per_part=turns_per_part
    ).drop("part", "segments")
    assert [row[1:] for row in sorted(set(collect_tuples(result_df)))] == list(
        expected.values()
    )


def test_template_controls_segments_and_loss_mask(spark):
    template = replace(
        DEFAULT_TEMPLATE,
        begin="",
        turn_start="{",
        role_end=": ",
        turn_end="}",
        loss_on_turn_end=True,
    )
    turns_df = create_turns_df(spark, [(1, 0, "user", "hi"), (1, 1, "assistant", "a}")])
    assert list(
        map(tuple, format_conversations(turns_df, template).first()["segments"])
    ) == [
        *[("{user: ", False), ("hi", False), ("}", False)],
        *[("{assistant: ", False), ("a␛2;", True), ("}", True), ("</s>", False)],
    ]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        *[(None, 0, "user", "a")] * 2,
        (None, 1, None, None),
    ]
    parts_df = format_conversations(
        create_turns_df(spark, [*rows, (5, -1, "user", LONG_TEXT)])
    ).orderBy("conv_id", "part")
    turns = collect_tuples(
        parts_df.select(
            "conv_id", F.inline(parse_turns(formatted_text(F.col("segments"))))
        )
    )
    assert turns[:3] == [(None, "user", text) for text in "aab"]
    assert turns[3:] == [(None, "", ""), (None, "user", "last"), (5, "user", LONG_TEXT)]
    assert format_conversations(create_turns_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "change",
    [{"escape": "<"}, {"escape": "ab"}, {"turn_end": "##"}, {"reserved": ("1st",)}],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError, match="escape|marker"):
        replace(DEFAULT_TEMPLATE, **change)
