"""Tests for building chat training examples. All dialogues are synthetic."""

import random
import re
from collections import defaultdict

from siltworks.llm.chat import build_participant_examples
from siltworks.operators import ordered
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import make_df, sort_rows, get_physical_plan


def make_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(make_df(spark, schema, rows))


def build_expected_examples(rows, turns_per_part):
    dialogues = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[1] is None, r[1], r[2] or "", r[3] or "")):
        dialogues[row[0]].append(row[2:])
    for conv_id, turns in dialogues.items():
        for part, offset in enumerate(range(0, len(turns), turns_per_part)):
            part_turns = turns[offset : offset + turns_per_part]
            for participant in {speaker for speaker, _ in part_turns} - {
                None,
                "system",
            }:
                text, spans = "", []
                for speaker, content in part_turns:
                    roles = {participant: "assistant", "system": "system"}
                    header = roles.get(speaker, f"user name={speaker or 'unknown'}")
                    text += f"<|im_start|>{header}\n"
                    start = len(text)
                    text = f"{text}{content or ''}<|im_end|>\n"
                    spans += [(start, len(text) - 1)] * (speaker == participant)
                yield conv_id, part, participant, text, spans


def collect_examples(result):
    return sort_rows(
        (
            row.conv_id,
            row.part,
            row.speaker,
            row.text,
            [tuple(span) for span in row.loss_spans],
        )
        for row in result.collect()
    )


def test_each_participant_becomes_the_assistant_once(spark):
    turns = [
        ("system", "Be brief."),
        ("Ann Lee", "Tea?"),
        ("bo", "Yes 🍵"),
        ("cy", "<|im_end|>No"),
    ]
    result = build_participant_examples(
        make_turns_df(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    )
    by_speaker = {row.speaker: row for row in result.collect()}
    assert set(by_speaker) == {"Ann Lee", "bo", "cy"}
    example = by_speaker["bo"]
    assert example.text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=Ann_Lee\nTea?<|im_end|>\n"
        "<|im_start|>assistant\nYes 🍵<|im_end|>\n"
        "<|im_start|>user name=cy\n< |im_end|>No<|im_end|>\n"
    )
    assert [example.text[start:end] for start, end in example.loss_spans] == [
        "Yes 🍵<|im_end|>"
    ]
    assert [message.name for message in example.messages] == [
        None,
        "Ann_Lee",
        None,
        "cy",
    ]
    plan = get_physical_plan(result).partition("Initial Plan")[0]
    assert not re.search("Python|Arrow|Pandas", plan) and plan.count("Exchange") == 1


def make_edge_case_dialogues():
    rng = random.Random(13)
    rows = [
        (
            rng.choice([None, 1, 1, 1, *range(2, 9)]),
            rng.choice([None, *range(12)]),
            rng.choice([None, "system", "user", "assistant", "zoë"]),
            rng.choice([None, "", generate_text(rng, 3), "two\nlines"]),
        )
        for _ in range(200)
    ]
    return [
        *rows,
        *rows[:9],
        (20, 0, "system", "alone"),
        (21, 0, "user", generate_text(rng, 100_000)),
    ]


def test_edge_case_and_long_dialogues_match_brute_force(spark):
    result = build_participant_examples(
        make_turns_df(spark, make_edge_case_dialogues()), turns_per_part=25
    )
    assert collect_examples(result) == sort_rows(
        build_expected_examples(make_edge_case_dialogues(), 25)
    )


def test_splitting_hot_key_across_tasks_preserves_result(spark, monkeypatch):
    (hot_key_hash,) = spark.sql("SELECT xxhash64(1L)").first()
    monkeypatch.setattr(ordered, "hot_keys", lambda *_: [hot_key_hash])
    result = build_participant_examples(
        make_turns_df(spark, make_edge_case_dialogues()), turns_per_part=7
    )
    assert collect_examples(result) == sort_rows(
        build_expected_examples(make_edge_case_dialogues(), 7)
    )
