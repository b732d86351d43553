"""Test reply trees against a reference traversal, and template round trips, on synthetic chats."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from arcloom.llm.chat import (
    ChatTemplate,
    format_paths,
    format_reply_trees,
    masked_texts,
)
from arcloom.llm.queries import chat_round_trip
from arcloom.llm.replies import select_best_paths
from tests.llm.support import (
    assert_same_records,
    generate_text,
    with_conflicting_columns,
)
from tests.support.spark import make_df, get_physical_plan

MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
PATHS_SCHEMA = "conv_id bigint, branch bigint, path_score double, depth bigint, role string, text string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def compute_expected_paths(rows, limit):
    for conv_id in {row[0] for row in rows}:
        tree = {row[1]: row for row in rows if row[0] == conv_id}
        paths = []
        for leaf in tree.keys() - {row[2] for row in tree.values()}:
            path = [tree[leaf]]
            while path[0][2] in tree:
                path.insert(0, tree[path[0][2]])
            paths.append((-sum(row[5] for row in path) / len(path), leaf, path))
        for branch, (negated_score, _, path) in enumerate(sorted(paths)[:limit], 1):
            for depth, row in enumerate(path):
                yield conv_id, branch, 0.0 - negated_score, depth, row[1], row[3], row[
                    4
                ]


@pytest.mark.parametrize("limit", [2, None])
def test_selects_best_paths_in_random_trees_with_tied_scores(spark, limit):
    rng = random.Random(4)
    rows = [
        (
            conv_id,
            n,
            n - rng.randint(1, max_parent_offset),
            "user",
            f"m{n}",
            float(rng.randint(0, 2)),
        )
        for conv_id, (size, max_parent_offset) in enumerate(
            [(1, 1), (9, 1), (40, 2), (30, 6), (17, 3)]
        )
        for n in range(size)
    ]
    result = select_best_paths(
        with_conflicting_columns(make_df(spark, rows, MESSAGES_SCHEMA)), limit
    )
    assert_same_records(result, compute_expected_paths(rows, limit))


def test_formats_best_branch_with_edge_case_messages(spark):
    rows = [
        (1, 1, None, "user", "Hi", None),
        (1, 2, 1, "assistant", "Go away", float("nan")),
        (1, 3, 1, "assistant", "Héllo", 4.0),
        (1, 3, 1, "assistant", "Héllo", 4.0),
        (1, 3, 1, "assistant", "An earlier draft", 1.0),
        (1, None, 3, "user", "no id", 9.0),
        (None, 4, 3, "user", "no conversation", 9.0),
        (2, 1, 3, "user", "in a cycle", 1.0),
        (2, 2, 1, "user", "in a cycle", 1.0),
        (2, 3, 2, "user", "in a cycle", 1.0),
        (2, 4, 3, "user", "below a cycle", 1.0),
        (2, 5, 99, None, None, 1.0),
    ]
    result = format_reply_trees(make_df(spark, rows, MESSAGES_SCHEMA))

    span = {"start": 29, "end": 34, "byte_start": 29, "byte_end": 35}
    expected = [
        (1, 1, 2.0, "<|user|>\nHi</s><|assistant|>\nHéllo</s>", [span]),
        (2, 1, 1.0, "<||>\n</s>", []),
    ]
    assert_same_records(result, expected)
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Pandas", "InArrow")
    )


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", ":\n", "<|im_end|>", ("aa",))],
)
def test_adversarial_text_round_trips_without_control_token_injection(spark, template):
    rng = random.Random(6)
    fragments = [*template.controls, *"\\<>|/s[]\n$a:é\U0001f600", "\\\\", "</", "$1"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (
                rng.choice(["assistant", "user", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(5)
        ]
        for _ in range(150)
    ]
    rows = [
        (n, 1, 0.0, depth, *turn)
        for n, chat in enumerate(chats)
        for depth, turn in enumerate(chat)
    ]
    paths = make_df(spark, rows, PATHS_SCHEMA)

    formatted = format_paths(paths, template).withColumns(
        {"turns": template.turns_of(F.col("formatted")), "learned": masked_texts()}
    )
    for row in formatted.collect():
        assert [tuple(turn) for turn in row.turns] == chats[row.conv_id]
        assert row.learned == [
            text for role, text in chats[row.conv_id] if role == "assistant"
        ]
        for span in row.loss_spans:
            span_bytes = row.formatted.encode()[span.byte_start : span.byte_end]
            assert row.formatted[span.start : span.end].encode() == span_bytes
    for (escaped,) in paths.select(template.escape(F.col("text"))).collect():
        assert not any(token in escaped for token in template.controls)


def test_rejects_ambiguous_templates():
    for template_kwargs in (
        {"turn_end": "##"},
        {"role_end": "\n"},
        {"reserved": ("\\n",)},
    ):
        with pytest.raises(ValueError):
            ChatTemplate(**template_kwargs)


def test_round_trip_handles_ties_nulls_and_long_conversations(spark):
    edge_case_turns = [
        (0, "user", "b"),
        (0, "user", "c"),
        (2, None, "d"),
        (5, "assistant", None),
    ]
    edge_case_turns += [
        (7, "assistant", "</s>"),
        (7, "assistant", "</s>"),
        (None, "assistant", "a"),
    ]
    long_turns = [
        (n, ("user", "assistant")[n % 2], generate_text(n, 2000)) for n in range(70)
    ]
    rows = (
        [(1, *turn) for turn in edge_case_turns]
        + [(2, *turn) for turn in long_turns]
        + [(None, 0, "user", "x")]
    )

    def summarize(conv_id, turns):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        return conv_id, len(turns), digests[0], len(assistant_text), digests[1]

    result = chat_round_trip(
        with_conflicting_columns(make_df(spark, rows[::-1], TURNS_SCHEMA))
    )
    assert_same_records(
        result.drop("formatted_chars"),
        [summarize(1, edge_case_turns), summarize(2, long_turns)],
    )


def test_empty_table(spark):
    assert chat_round_trip(make_df(spark, [], TURNS_SCHEMA)).isEmpty()
