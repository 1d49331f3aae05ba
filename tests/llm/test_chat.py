"""Round-trip tests for conversation formatting. All turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from riskloom.llm.chat import INSTRUCTION_TEMPLATE, format_conversations, parse_turns
from riskloom.llm.chat_audit import conversation_digests
from tests.llm.corpora import collect_row_counts, read_sample_rows


def make_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.selectExpr(
        "*", "1 AS position", "2 AS state", "3 AS part", "4 AS segments"
    )


def group_sorted_turns(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        key: [turn[2:] for turn in sorted(turns)]
        for key, turns in conversations.items()
    }


def expected_digests(rows):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id, turns in group_sorted_turns(rows).items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), sha256_hex(transcript), len(
            assistant_text
        ), sha256_hex(assistant_text)


def make_adversarial_rows():
    rng = random.Random(0)
    fragments = [
        *INSTRUCTION_TEMPLATE.controls,
        "\\",
        "\\\\",
        "[",
        "<",
        "INST]",
        "/s>",
        "$1",
        "\n",
        "😀",
    ]
    roles = ["user", "assistant", "system", "tool", "[TEXT]\\", None]
    rows = [
        (
            rng.choice([1, 1, 2, 3, None]),
            rng.choice([None, *range(-5, 40)]),
            rng.choice(roles),
            rng.choice(
                [
                    None,
                    "".join(rng.choices(fragments, k=6)),
                    "".join(rng.choices(fragments, k=2)),
                ]
            ),
        )
        for _ in range(300)
    ]
    return [*rows, *rows[:9], (4, 0, "assistant", "[INST]\\" * 100_000)]


def test_digests_match_input(spark, small_dir):
    rows = read_sample_rows(
        small_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    rows += make_adversarial_rows()
    digests_df = conversation_digests(
        format_conversations(make_turns_df(spark, rows), chunk_turns=4)
    )
    assert collect_row_counts(digests_df, *digests_df.columns[:5]) == Counter(
        expected_digests(rows)
    )


def test_format_and_parse_round_trip(spark):
    rows = make_adversarial_rows()
    texts = defaultdict(str)
    for row in (
        format_conversations(make_turns_df(spark, rows)).orderBy("position").collect()
    ):
        texts[row.conv_id] += "".join(segment.text for segment in row.segments)
    parsed = {
        key: list(parse_turns(text, INSTRUCTION_TEMPLATE))
        for key, text in texts.items()
    }
    assert parsed == group_sorted_turns(rows)


def test_loss_mask_includes_only_assistant_text(spark):
    turns_df = make_turns_df(spark, [(1, 1, "assistant", "b</s>"), (1, 0, "user", "a")])
    formatted = format_conversations(turns_df).orderBy("position").collect()
    assert [tuple(segment) for row in formatted for segment in row.segments] == [
        ("<s>[INST]", False),
        ("a", False),
        ("[/INST]", False),
        ("[REPLY]", False),
        ("b<\\/s>", True),
        ("[/REPLY]</s>", False),
    ]


def test_state_machine_rejects_invalid_role_sequences_across_chunks(spark):
    expected_errors = {
        "suaua": None,
        "uau": None,
        "a": "unexpected_role",
        "uaau": "unexpected_role",
    }
    expected_errors |= {
        "uasu": "unexpected_role",
        "s": "unfinished",
        "ut": "unknown_role",
    }
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    rows = [
        (conv_id, turn, roles[r], "x")
        for conv_id, sequence in enumerate(expected_errors)
        for turn, r in enumerate(sequence)
    ]
    digests_df = conversation_digests(
        format_conversations(make_turns_df(spark, rows), chunk_turns=2)
    )
    assert collect_row_counts(digests_df, "conv_id", "first_fault") == Counter(
        enumerate(expected_errors.values())
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        conversation_digests(format_conversations(make_turns_df(spark, []))).collect()
        == []
    )


@pytest.mark.parametrize(
    "change",
    [{"end": "[INST]"}, {"end": "</s>["}, {"begin": "\\b"}, {"first_roles": ("tool",)}],
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, **change)
