"""Tests for chat template formatting and parsing. All conversations are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from footfall.llm.chat import ChatTemplate, format_conversations
from footfall.llm.queries import chat_digests
from footfall.sources.tables import table_from_rows
from tests.support import to_multiset, physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CUSTOM_TEMPLATE = ChatTemplate(
    "<|begin|>",
    {
        "user": ("<|start|>user\n", "<|end|>"),
        "assistant": ("<|start|>bot\n", "<|end|>"),
    },
    ("^(", "\\", ")$"),
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_applies_minimal_escaping_to_conflicting_text_only(spark):
    texts = ["a < b & [c]", "</s>[INST] a < b", "&#60; <", "done"]
    rows = list(zip([1] * 4, range(4), ["system", "user", "assistant", "tool"], texts))
    (sample,) = format_conversations(
        table_from_rows(spark, rows[::-1], TURNS_SCHEMA)
    ).collect()
    assert sample.formatted == (
        "<s>[SYS]a < b & [c][/SYS][INST]&#60;/s>&#91;INST] a < b[/INST][ASST]&#38;#60; &#60;</s>"
        "[ROLE]tool[SAYS]done[/ROLE]"
    )
    assert sample.n_escaped_turns == 2
    assert "".join(segment.text for segment in sample.segments) == sample.formatted
    assert [segment.text for segment in sample.segments if segment.loss] == [
        "&#38;#60; &#60;"
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), CUSTOM_TEMPLATE])
def test_adversarial_and_edge_case_rows_round_trip(spark, template):
    rng, markers = Random(0), template.control_strings
    fragments = [
        *markers,
        *(marker[:-1] for marker in markers),
        *"&#;<[\\$ \n🙂",
        "&#60;",
        "&#38;",
        "#91;",
        "word",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "User",
        None,
        markers[0],
        template.other[1],
    ]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            text,
        )
        for text in (
            "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(400)
        )
    ]
    rows += [
        rows[0],
        (70, 0, "assistant", None),
        (71, 0, "assistant", "long <text> [" * 40_000 + markers[0]),
    ]

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )

    conflicting_columns = {
        name: F.lit(0) for name in ("part", "level", "turns", "formatted")
    }
    digests_df = chat_digests(
        table_from_rows(spark, rows, TURNS_SCHEMA)
        .withColumns(conflicting_columns)
        .repartition(3),
        template,
    )
    assert to_multiset(row[:5] for row in digests_df.collect()) == to_multiset(expected)
    assert "Python" not in physical_plan(digests_df)


def test_parser_stops_at_first_syntax_error(spark):
    texts = [
        ("[INST]a[/INST]",),
        ("<s>[INST]a[/INST]stray[INST]b[/INST]",),
        ("<s>[INST]a</s>",),
        ("<s>",),
    ]
    parsed_df = table_from_rows(spark, texts, "text string").select(
        ChatTemplate().parse(F.col("text"))
    )
    assert [turns for (turns,) in parsed_df.collect()] == [
        None,
        [("user", "a"), None],
        [None],
        [],
    ]


def test_splits_conversation_by_turns_per_part(spark):
    turns_df = table_from_rows(
        spark, [(1, turn, "user", str(turn)) for turn in range(3)], TURNS_SCHEMA
    )
    parts_df = format_conversations(turns_df, turns_per_part=2).select(
        "part", "formatted"
    )
    assert to_multiset(parts_df) == to_multiset(
        [(0, "<s>[INST]0[/INST][INST]1[/INST]"), (1, "<s>[INST]2[/INST]")]
    )


def test_handles_empty_input_and_rejects_ambiguous_template(spark):
    assert (
        format_conversations(table_from_rows(spark, [], TURNS_SCHEMA)).collect() == []
    )
    with pytest.raises(ValueError):
        ChatTemplate(roles={"user": ("<a", ">"), "assistant": ("<ab", ">")})
