"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

from tests.llm.support import with_conflicting_columns
from tripstrata.llm.preferences import (
    SIDES,
    ChatTemplate,
    format_preferences,
    with_token_masks,
)
from tripstrata.operators.frames import create_local_df

SHORT_TEMPLATE = ChatTemplate("<", ":", ">", trained_role="A", missing_role="?")


def make_turns_df(spark, rows):
    schema = "pair_id bigint, is_chosen boolean, turn bigint, role string, text string"
    return with_conflicting_columns(
        create_local_df(spark, rows, schema).repartition(3)
    ).selectExpr("*", "0 AS part", "0 AS chosen")


def make_pair_rows(pair_id, chosen, rejected):
    sides = ((True, chosen), (False, rejected))
    return [
        (pair_id, is_chosen, turn_index, *turn)
        for is_chosen, turns in sides
        for turn_index, turn in enumerate(turns)
    ]


def get_trained_segments(example, side):
    return [example[side][start:end] for start, end in example[f"{side}_spans"]]


def summarize_example(example):
    return (
        example.shared_turns,
        example.prompt,
        example.chosen,
        example.rejected,
        *(get_trained_segments(example, side) for side in SIDES),
    )


def test_common_prefix_becomes_prompt(spark):
    query, reply = ("U", "hi"), ("A", "😀!")
    rows = [
        *make_pair_rows(
            1,
            [query, reply, query, ("A", "a"), ("U", "b"), reply],
            [query, reply, query, ("A", "ab"), ("U", "b"), reply],
        ),
        *make_pair_rows(2, [query, reply], [query, reply]),
        *make_pair_rows(3, [query, reply], [query]),
        *make_pair_rows(4, [query, reply], [("S", "hi"), reply]),
        *make_pair_rows(5, [], [reply]),
    ]
    examples = {
        row.pair_id: summarize_example(row)
        for row in format_preferences(
            make_turns_df(spark, rows), SHORT_TEMPLATE
        ).collect()
    }
    assert examples == {
        1: (
            3,
            "<U:hi><A:😀!><U:hi><A:",
            "a><U:b><A:😀!>",
            "ab><U:b><A:😀!>",
            ["a>", "😀!>"],
            ["ab>", "😀!>"],
        ),
        2: (2, "<U:hi><A:😀!>", "", "", [], []),
        3: (1, "<U:hi>", "<A:😀!>", "", ["😀!>"], []),
        4: (0, "", "<U:hi><A:😀!>", "<S:hi><A:😀!>", ["😀!>"], ["😀!>"]),
        5: (0, "", "", "<A:😀!>", [], ["😀!>"]),
    }


def test_formatting_handles_edge_cases(spark):
    long_text = "x" * 1_000_000
    shared_turns = [
        (None, None, None, "first"),
        (None, 0, "U", "b"),
        (None, 0, "U", "<A:a>"),
        (None, 0, "U", "b"),
    ]
    rows = [
        (None, *turn)
        for turn in [
            *shared_turns,
            (True, 7, "A", None),
            (False, 7, "A", long_text),
            (False, 7, "A", long_text),
        ]
    ]
    (example,) = format_preferences(
        make_turns_df(spark, rows), SHORT_TEMPLATE
    ).collect()
    assert summarize_example(example) == (
        3,
        "<?:first><U:<A:a>><U:b><A:",
        ">",
        long_text + ">",
        [">"],
        [long_text + ">"],
    )
    assert format_preferences(make_turns_df(spark, [])).count() == 0


def test_concatenated_parts_match_unsplit_pair(spark):
    rng, rows = random.Random(0), []
    for pair_id in range(60):
        chosen = [
            (rng.choice("UA"), str(turn_index))
            for turn_index in range(rng.randint(1, 14))
        ]
        rejected = [
            (role, text + "!" * (rng.random() < 0.15))
            for role, text in chosen[: rng.randint(1, 20)]
        ]
        rows += make_pair_rows(pair_id, chosen, rejected)
    turns_df = make_turns_df(spark, rows)
    parts_by_pair = defaultdict(list)
    for part in (
        format_preferences(turns_df, SHORT_TEMPLATE, turns_per_row=3)
        .orderBy("part")
        .collect()
    ):
        parts_by_pair[part.pair_id].append(summarize_example(part))

    assert max(map(len, parts_by_pair.values())) == 5
    for unsplit in format_preferences(turns_df, SHORT_TEMPLATE).collect():
        counts, *texts, chosen, rejected = zip(
            *parts_by_pair[unsplit.pair_id], strict=True
        )
        assert (
            sum(counts),
            *map("".join, texts),
            sum(chosen, []),
            sum(rejected, []),
        ) == summarize_example(unsplit)


def test_loss_masks_cover_only_assistant_tokens(spark, vocabulary):
    rows = make_pair_rows(
        1,
        [("user", "Hi"), ("assistant", "Héllo"), ("user", "?"), ("assistant", " Bye")],
        [("user", "Hi")],
    )
    (example,) = with_token_masks(
        format_preferences(make_turns_df(spark, rows)), vocabulary
    ).collect()
    trained_ids = [
        token_id
        for token_id, is_trained in zip(
            example.chosen_ids, example.chosen_mask, strict=True
        )
        if is_trained
    ]
    assert (
        vocabulary.decode(trained_ids).decode() == "Héllo<|im_end|>\n Bye<|im_end|>\n"
    )
    assert (
        vocabulary.decode(example.prompt_ids + example.chosen_ids).decode()
        == example.prompt + example.chosen
    )
    assert example.rejected_ids == example.rejected_mask == []
