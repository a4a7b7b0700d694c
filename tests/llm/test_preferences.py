"""Tests for the prompts, completions and loss masks of preference pairs. All chat turns are synthetic."""

import itertools
import os
import random

import pyarrow as pa
import pytest

from airtime.llm.preferences import format_preferences

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PROMPT_TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hi </s>"),
    (1, 2, "assistant", "Olá"),
    (1, 3, "user", "2+2?"),
]


def collect_formatted_preferences(
    spark, tokenizer, chosen: list, rejected: list, **options
) -> list:
    turn_dfs = (
        spark.createDataFrame(rows, TURNS_SCHEMA) for rows in (chosen, rejected)
    )
    dfs_with_name_collisions = (
        df.selectExpr("*", "1 AS chosen", "2 AS part", "3 AS tie") for df in turn_dfs
    )
    return (
        format_preferences(*dfs_with_name_collisions, tokenizer, **options)
        .orderBy("conv_id", "part")
        .collect()
    )


def test_uses_common_prefix_as_prompt_and_trains_only_on_assistant_tokens(
    spark, tokenizer
):
    follow_up_turns = [(1, 5, "user", "Thanks"), (1, 6, "assistant", "Bye")]
    chosen, rejected = (
        [*PROMPT_TURNS, (1, 4, "assistant", answer), *follow_up_turns]
        for answer in ("Four", "Five")
    )
    (row,) = collect_formatted_preferences(
        spark, tokenizer, chosen[::-1] + PROMPT_TURNS, rejected[:-1]
    )
    assert (
        row.prompt
        == "<|system|>\nBe brief.</s><|user|>\nHi </s></s><|assistant|>\nOlá</s><|user|>\n2+2?</s>"
    )
    assert (
        row.chosen
        == "<|assistant|>\nFour</s><|user|>\nThanks</s><|assistant|>\nBye</s>"
    )
    assert row.rejected == "<|assistant|>\nFive</s><|user|>\nThanks</s>"
    assert (
        row.part,
        row.prompt_turns,
        row.chosen_turns,
        row.rejected_turns,
        row.usable,
    ) == (0, 4, 3, 2, True)

    assert (
        row.prompt_ids[0] == tokenizer.begin_id
        and row.prompt_ids.count(tokenizer.end_id) == 4
    )
    assert (len(row.chosen_mask), len(row.rejected_mask)) == (
        len(row.chosen_ids),
        len(row.rejected_ids),
    )
    target_ids = [
        list(itertools.compress(row[f"{side}_ids"], row[f"{side}_mask"]))
        for side in ("chosen", "rejected")
    ]
    decoded = tokenizer.decode(
        pa.array([*target_ids, row.chosen_ids], pa.list_(pa.int32()))
    ).to_pylist()
    assert decoded == ["FourBye", "Five", row.chosen.replace("</s>", "")]
    assert [ids.count(tokenizer.end_id) for ids in target_ids] == [2, 1]


def test_handles_edge_case_pairs(spark, tokenizer):
    shared_turns = [
        (None, None, None, None),
        (None, 0, "user", ""),
        (3, 0, "user", "a"),
        (3, 0, "user", "b"),
    ]
    chosen = [
        *PROMPT_TURNS,
        *shared_turns,
        (2, 0, "assistant", "alone"),
        (3, 1, "assistant", "long " * 100_000),
    ]
    null_key, identical, unmatched, tied = collect_formatted_preferences(
        spark,
        tokenizer,
        chosen,
        [*PROMPT_TURNS, *shared_turns, (3, 1, "assistant", None)],
    )
    assert null_key.prompt == "<|unknown|>\n</s><|user|>\n</s>"
    assert (
        identical.prompt_turns,
        identical.chosen,
        identical.rejected_ids,
        identical.usable,
    ) == (4, "", [], False)
    assert (
        unmatched.prompt,
        unmatched.chosen_turns,
        unmatched.rejected_turns,
        unmatched.usable,
    ) == ("", 1, 0, False)
    assert (tied.prompt_turns, tied.rejected, tied.usable) == (
        2,
        "<|assistant|>\n</s>",
        True,
    )
    assert sum(tied.chosen_mask) > 100_000
    assert collect_formatted_preferences(spark, tokenizer, [], []) == []


def test_long_conversation_parts_concatenate_to_unsplit_result(spark, tokenizer):
    chosen = [
        (1, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(200)
    ]
    chosen += [(2, 0, "assistant", str(number)) for number in range(200)]
    rejected = [turn for turn in chosen if turn[3] != "121"]
    unsplit_rows, parts = (
        collect_formatted_preferences(
            spark, tokenizer, chosen, rejected, part_turns=limit
        )
        for limit in (1000, 20)
    )
    assert max(row.prompt_turns + row.chosen_turns for row in parts) < 40
    for expected in unsplit_rows:
        for column in (
            "prompt",
            "chosen",
            "rejected",
            "prompt_ids",
            "chosen_ids",
            "chosen_mask",
            "rejected_mask",
        ):
            assert [
                item
                for row in parts
                if row.conv_id == expected.conv_id
                for item in row[column]
            ] == [*expected[column]]


@pytest.mark.parametrize(
    ("part_turns", "broadcast"), [(256, True), (4, True), (4, False)]
)
def test_prompt_split_matches_reference_on_random_pairs(
    spark, tokenizer, monkeypatch, part_turns, broadcast
):
    monkeypatch.setattr("airtime.llm.preferences.is_small", lambda df: broadcast)
    rng = random.Random(0)
    chosen = []
    rejected = []
    expected = {}
    for conv_id in (None, *range(80)):
        turns = [
            (conv_id, turn, rng.choice(("user", "assistant")))
            for turn in range(rng.randint(1, 14))
        ]
        chosen_turns = [(*turn, "same") for turn in turns]
        rejected_turns = [
            (*turn, rng.choices(("same", "other"), (8, 1))[0])
            for turn in turns
            if rng.random() < 0.95
        ]
        prefix_len = len(os.path.commonprefix([chosen_turns, rejected_turns]))
        sections = (
            chosen_turns[:prefix_len],
            chosen_turns[prefix_len:],
            rejected_turns[prefix_len:],
        )
        usable = all(
            any(turn[2] == "assistant" for turn in section) for section in sections[1:]
        )
        expected[conv_id] = (
            [
                "".join(f"<|{turn[2]}|>\n{turn[3]}</s>" for turn in section_turns)
                for section_turns in sections
            ],
            {usable},
            1,
        )
        chosen = chosen + chosen_turns * rng.randint(1, 3)
        rejected = rejected + rejected_turns[::-1]

    actual = {}
    result = collect_formatted_preferences(
        spark, tokenizer, chosen, rejected, part_turns=part_turns
    )
    for conv_id, (*parts,) in itertools.groupby(result, lambda row: row.conv_id):
        texts = [
            "".join(row[section] for row in parts)
            for section in ("prompt", "chosen", "rejected")
        ]
        bos_count = sum(row.prompt_ids.count(tokenizer.begin_id) for row in parts)
        actual[conv_id] = texts, {row.usable for row in parts}, bos_count
    assert actual == expected


def test_texts_are_shuffled_once(spark, tokenizer, capsys):
    turns_df = spark.createDataFrame(PROMPT_TURNS, TURNS_SCHEMA)
    format_preferences(turns_df, turns_df, tokenizer, part_turns=2).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
