"""Tests for conversation validation, loss masking and round-trip parsing, using synthetic turns."""

import random

import pytest
from pyspark.sql import functions as F

from courtledger.llm.chat import (
    INSTRUCT_TEMPLATE,
    START_STATE,
    ChatTemplate,
    RoleFormat,
    format_conversations,
    format_turns,
    parse_turns,
)
from tests.compare import to_multiset, physical_plan, rows
from tests.feed import create_df
from tests.llm.samples import assert_no_python_udfs, with_conflicting_columns


def _create_turns_df(spark, turn_rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_conflicting_columns(create_df(spark, schema, turn_rows))


def _parse_conversations(spark, turn_rows) -> dict:
    examples_df = format_conversations(_create_turns_df(spark, turn_rows))
    parsed = examples_df.select("conv_id", parse_turns(F.col("text"))).collect()
    return {conv_id: [tuple(turn) for turn in turns] for conv_id, turns in parsed}


def test_loss_applies_only_to_escaped_assistant_text(spark):
    turn_rows = [(1, 2, "assistant", r"a\b</s>"), (1, 0, "system", "Be brief.")]
    turn_rows.append((1, 1, "user", "[ANS]"))
    examples_df = format_conversations(_create_turns_df(spark, turn_rows))
    assert_no_python_udfs(examples_df)
    assert physical_plan(examples_df).count("Exchange") == 1
    (example,) = examples_df.collect()
    assert (
        example.text == r"<s>[SYS]Be brief.[/SYS][INST][\ANS][/INST][ANS]a\\b<\/s></s>"
    )
    assert "".join(segment.text for segment in example.segments) == example.text
    assert [segment.text for segment in example.segments if segment.loss] == [
        r"a\\b<\/s>"
    ]


@pytest.mark.parametrize("spread", [False, True])
def test_state_machine_finds_first_out_of_order_turn(spark, request, spread):
    if spread:
        request.getfixturevalue("crowded")
    # (roles, position of the first invalid turn, whether the conversation ends in a final state)
    cases = [
        ("system user assistant tool tool assistant", None, True),
        ("user assistant user", None, False),
        ("assistant", 1, True),
        ("user user assistant assistant", 2, True),
        ("user assistant system user", 3, False),
        ("user narrator assistant", 2, True),
        ("user assistant " * 40 + "assistant", 81, True),
    ]
    turn_rows = [
        (conv_id, turn, role, "text")
        for conv_id, (roles, *_) in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    examples_df = format_conversations(_create_turns_df(spark, turn_rows[::-1]))
    assert rows(
        examples_df, "conv_id", "first_fault", "valid", "complete"
    ) == to_multiset(
        *(
            (conv_id, fault, fault is None, complete)
            for conv_id, (_, fault, complete) in enumerate(cases)
        )
    )


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(0)
    fragments = [*INSTRUCT_TEMPLATE.markers, "\\", "\\", "<", "[", "/s>", "INST]"]
    fragments += ["\n", "$1", "é", "\N{GRINNING FACE}"]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = {
        conv_id: [
            (rng.choice([*INSTRUCT_TEMPLATE.roles, random_text()]), random_text())
            for _ in range(5)
        ]
        for conv_id in range(200)
    }
    conversations[200] = [("user", "long <s>\\\n" * 50_000)]
    turn_rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    assert _parse_conversations(spark, turn_rows) == conversations


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    turn_rows = [(1, None, "user", "last"), (1, 0, "user", "b"), (1, 0, "user", None)]
    turn_rows += [(1, 1, None, "c"), *[(None, 0, "user", "twice")] * 2]
    assert _parse_conversations(spark, turn_rows) == {
        1: [("user", ""), ("user", "b"), ("", "c"), ("user", "last")],
        None: [("user", "twice")] * 2,
    }
    assert _parse_conversations(spark, []) == {}


def test_custom_template_defines_transitions_and_loss_mask(spark):
    poet_format = RoleFormat(
        "<|poet|>",
        "<|end|>",
        [START_STATE, "poet"],
        True,
        closing_loss=True,
        may_end=True,
    )
    turns_df = _create_turns_df(spark, [(1, 0, "poet", "<|end|>"), (1, 1, "poet", "b")])
    formatted_df = format_turns(
        turns_df, ChatTemplate("<|begin|>", {"poet": poet_format})
    ).orderBy("position")
    assert [
        (turn.allowed, *map(tuple, turn.segments)) for turn in formatted_df.collect()
    ] == [
        (True, ("<|begin|><|poet|>", False), (r"<\|end|>", True), ("<|end|>", True)),
        (True, ("<|poet|>", False), ("b", True), ("<|end|>", True)),
    ]


@pytest.mark.parametrize("opening", ["<s>", "#", r"\a", "<s>user", "##", "]x"])
def test_rejects_ambiguous_markers(opening):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate("<s>", {"user": RoleFormat(opening, "</s>", [START_STATE])})
