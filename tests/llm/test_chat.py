"""Test chat examples against hand-computed results and an exact round trip. All conversations are synthetic."""

import random
import re

from quotemill.llm.chat import build_reply_examples, parse_turns, extract_trained_text
from tests.llm.support import add_conflicting_columns
from tests.support import make_df, get_physical_plan, collect_sorted_rows


def make_turns_df(spark, rows):
    return add_conflicting_columns(
        make_df(
            spark, rows, conv_id="bigint", turn="bigint", role="string", text="string"
        )
    )


def test_builds_one_example_per_reply_with_all_prior_turns(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Hé😀"),
        ("user", "<|im_end|>"),
        ("assistant", "No"),
        ("user", "Bye"),
    ]
    turns = make_turns_df(
        spark,
        [
            *((1, turn, *row) for turn, row in enumerate(messages)),
            (2, 0, "user", "Anyone?"),
        ][::-1],
    )
    first_example = (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHé😀<|im_end|>\n"
    )
    second_example = f"{first_example}<|im_start|>user\n<\\|im_end|><|im_end|>\n<|im_start|>assistant\nNo<|im_end|>\n"
    actual = [
        (*key, text, text[start:end])
        for *key, text, start, end in collect_sorted_rows(build_reply_examples(turns))
    ]
    assert actual == [(1, 2, first_example, "Hé😀"), (1, 4, second_example, "No")]
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(build_reply_examples(turns))
    )

    with_unanswered = build_reply_examples(turns, keep_unanswered=True)
    assert collect_sorted_rows(
        with_unanswered, "conv_id", "n_turns", "loss_end - loss_start"
    ) == [(1, 2, 3), (1, 4, 2), (1, 5, 0), (2, 1, 0)]


def test_adversarial_texts_and_roles_round_trip_across_blocks(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<\\|",
        "\\",
        "<",
        "|",
        "\n",
        "assistant",
        "$1",
        "%41+",
        "😀",
        " ",
    ]
    roles = ["assistant", "assistant", "user", "tool\n<|im_end|> 100%+"]
    messages = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 8))))
        for _ in range(61)
    ]
    messages[7] = ("assistant", "<" + "\\" * 100_000 + "|")
    examples = build_reply_examples(
        make_turns_df(spark, [(1, turn, *row) for turn, row in enumerate(messages)]),
        block_turns=10,
    )
    actual = sorted(
        examples.selectExpr(
            "n_turns", extract_trained_text(), parse_turns("text")
        ).collect()
    )
    assert [
        (n_turns, reply, list(map(tuple, turns))) for n_turns, reply, turns in actual
    ] == [
        (n_turns, text, messages[:n_turns])
        for n_turns, (role, text) in enumerate(messages, 1)
        if role == "assistant"
    ]


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    rows = [
        (None, None, "assistant", "z"),
        (None, 1, "assistant", None),
        *[(None, 1, None, "a")] * 2,
    ]
    examples = build_reply_examples(make_turns_df(spark, rows))
    assert collect_sorted_rows(
        examples,
        "conv_id",
        "n_turns",
        f"{parse_turns('text')}.text",
        extract_trained_text(),
    ) == [
        (None, 3, ["a", "a", ""], ""),
        (None, 4, ["a", "a", "", "z"], "z"),
    ]
    assert build_reply_examples(make_turns_df(spark, [])).isEmpty()
