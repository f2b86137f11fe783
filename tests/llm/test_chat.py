"""Tests for chat template formatting. The chat turns defined here are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    random_text,
    read_table_rows,
    normalize_rows,
    with_conflicting_columns,
)
from tickloom.llm.chat import (
    START_STATE,
    ChatTemplate,
    format_turns,
    formatted_text,
    filter_valid_conversations,
)
from tickloom.llm.chat_audit import audit_formatted_turns


def create_conversations_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "conv_id bigint, turn bigint, role string, text string"
    )


def expected_audit(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), digests[0], len(assistant_text), digests[1]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng, template = random.Random(1), ChatTemplate()
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "0",
        "2",
        "<",
        "</",
        "turn>",
        "\n",
        "😀",
        "### Assistant: ",
    ]
    roles = ["user", "assistant", "assistant", None, "x<says>\\"]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(-3, 20)]),
            rng.choice(roles),
            "".join(text) or None,
        )
        for text in (rng.choices(fragments, k=rng.randrange(7)) for _ in range(1_500))
    ]
    rows += [
        rows[0],
        (99, 0, "assistant", random_text(90_000, 1)),
        (99, 1, "assistant", ""),
    ]
    conversations = with_conflicting_columns(
        create_conversations_df(spark, rows), "part", "segments", "entry"
    )
    turns = format_turns(conversations, template, part_turns=4)
    assert normalize_rows(
        row[:5] for row in audit_formatted_turns(turns).collect()
    ) == normalize_rows(expected_audit(rows))
    for (text,) in turns.select(formatted_text()).collect():
        assert [text.count(marker) for marker in template.controls] == [1, 1, 1, 0]
    assert audit_formatted_turns(format_turns(conversations.limit(0))).collect() == []


@pytest.mark.parametrize("part_turns", [1, 3, 256])
def test_state_machine_rejects_invalid_role_transitions(spark, part_turns):
    role_names = {"s": "system", "u": "user", "a": "assistant", "?": None}
    role_sequences = ["suaua", "uau", "au", "uuau", "uasu", "u?a"]
    rows = [
        (i, 2 * turn, role_names[role], "hi")
        for i, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]
    turns = format_turns(create_conversations_df(spark, rows), part_turns=part_turns)
    rejected = turns.filter("not in_order").select("conv_id", "turn").collect()
    assert normalize_rows(rejected) == [(2, 0), (3, 2), (4, 4), (5, 2), (5, 4)]
    assert {row.conv_id for row in filter_valid_conversations(turns).collect()} == {
        0,
        1,
    }


def test_custom_template_sets_markers_role_order_and_loss_mask(spark):
    template = ChatTemplate(
        "[",
        "|",
        "]",
        (),
        {START_STATE: ("ask",), "ask": ("tell",)},
        ("tell",),
        train_on_closing=True,
    )
    turns = format_turns(
        create_conversations_df(spark, [(1, 0, "ask", "a]"), (1, 1, "tell", "b")]),
        template,
    )
    segments = [
        tuple(segment)
        for row in turns.filter("in_order").orderBy("turn").collect()
        for segment in row.segments
    ]
    assert segments == [
        ("[ask|", False),
        ("a\\2", False),
        ("]", False),
        ("[tell|", False),
        ("b", True),
        ("]", True),
    ]


@pytest.mark.parametrize("closing", ["", "###", "<turn>", "turn", "1>", "<a\\b>"])
def test_rejects_ambiguous_markers(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)


def test_sample_conversations_round_trip(spark, sample_dir):
    actual = audit_formatted_turns(
        format_turns(spark.read.parquet(f"{sample_dir}/conversations.parquet"))
    ).collect()
    rows = read_table_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert normalize_rows(row[:5] for row in actual) == normalize_rows(
        expected_audit(rows)
    )
