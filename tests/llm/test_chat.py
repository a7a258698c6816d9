"""Tests for chat formatting: turns round-trip through an independent parser, even if they contain template markers.

All turns are synthetic test data.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from bursar.llm import jobs
from bursar.llm.chat import CHATML, ChatTemplate, audit_chats, format_chats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    make_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows, sample_dir


def unescape_content(content: str, template: ChatTemplate) -> str:
    escapable = {"\\", template.opening[0], template.separator[0], template.closing[0]}
    codes = "|".join(f"{ord(character):04x}" for character in escapable)
    return re.sub(rf"\\u({codes})", lambda match: chr(int(match[1], 16)), content)


def parse_turns(formatted: str, template: ChatTemplate) -> list[tuple[str, str]]:
    *parts, rest = formatted.split(template.closing)
    assert not rest and all(part.startswith(template.opening) for part in parts)
    assert [formatted.count(control) for control in template.controls] == [
        len(parts)
    ] * 2
    turns = (
        part.removeprefix(template.opening).split(template.separator, 1)
        for part in parts
    )
    return [
        (unescape_content(role, template), unescape_content(text, template))
        for role, text in turns
    ]


def test_sample_conversations_round_trip_without_python_udfs(spark, whole_plan):
    digests_df = audit_chats(jobs.chat_examples(spark, sample_dir("sf0.01")))
    plan = whole_plan(digests_df)
    assert (
        not re.search("Python|Pandas|Arrow|ExistingRDD", plan)
        and plan.count("Exchange") == 1
    )
    assert_matches_corpus_sql(digests_df, sample_dir("sf0.01"), "conversation_digests")


@pytest.mark.parametrize(
    "template", [ChatTemplate(), CHATML], ids=["default", "chatml"]
)
def test_markers_and_escape_sequences_cannot_inject_turns(spark, dice, template):
    markers = [
        template.opening,
        template.separator,
        template.closing,
        *template.controls,
    ]
    fragments = [
        *markers,
        *(marker[:2] for marker in markers),
        *"\\#<:\né🙂",
        r"\u0023",
        r"\u003c",
        r"\u005c",
        "u005c",
    ]
    conversations = defaultdict(list)
    for conv_id in range(300):
        for _ in range(dice.randint(1, 4)):
            role = dice.choice(
                [
                    "user",
                    "assistant",
                    "assistant",
                    "".join(dice.choices(fragments, k=2)),
                ]
            )
            conversations[conv_id].append(
                (role, "".join(dice.choices(fragments, k=dice.randrange(5))))
            )
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    examples = format_chats(
        make_df(spark, "conversations", dice.sample(rows, len(rows))), template
    ).collect()
    assert {
        row.conv_id: parse_turns(row.formatted, template) for row in examples
    } == conversations
    for row in examples:
        loss_texts = [
            row.formatted.encode()[start : start + length].decode()
            for start, length in row.loss_spans
        ]
        assistant_texts = [
            text for role, text in conversations[row.conv_id] if role == "assistant"
        ]
        assert [
            unescape_content(text, template) for text in loss_texts
        ] == assistant_texts


def test_escapes_only_text_that_conflicts_with_template(spark):
    turns = [(1, 0, "user", r"C:\new # <b>"), (1, 1, "assistant", "### user: </turn>")]
    expected = "### user: C:\\new # <b></turn>\n### assistant: \\u0023## user: \\u003c/turn></turn>\n"
    assert collect_sorted_rows(
        format_chats(make_df(spark, "conversations", turns)),
        "formatted",
        "escaped_turns",
    ) == [(expected, 1)]


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark, tmp_path):
    rows = [(1, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, None, "user", "last"),
        (2, 0, "user", "b"),
        (2, 0, "user", "###"),
        (2, 0, None, "a"),
        (None, 0),
    ] * 2
    turns_df = with_conflicting_columns(
        make_df(spark, "conversations", rows), "part end escaped in_loss formatted"
    )
    data_dir = write_corpus(tmp_path, conversations=rows)
    assert_matches_corpus_sql(
        audit_chats(format_chats(turns_df)), data_dir, "conversation_digests"
    )


def test_splits_long_conversation_into_parts(spark):
    turns_df = make_df(
        spark, "conversations", [(1, i, "user", str(i)) for i in range(25)]
    )
    parts = collect_sorted_rows(
        format_chats(turns_df, turns_per_part=10), "part", "formatted"
    )
    assert [len(parse_turns(text, ChatTemplate())) for _, text in parts] == [10, 10, 5]
    assert (
        "".join(text for _, text in parts) == format_chats(turns_df).first().formatted
    )


@pytest.mark.parametrize(
    "markers", [("", ": ", "</t>"), ("User", ": ", "</t>"), ("### ", "", "</t>")]
)
def test_rejects_template_with_unescapable_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
