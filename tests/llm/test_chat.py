"""Test chat prefix examples against a pure-Python reference implementation. All turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, create_df
from tests.support import values
from watchthrough.llm.chat import (
    LAST_PART,
    ChatTemplate,
    build_prefix_examples,
    extract_loss_text,
)


def create_turns_df(spark, rows):
    return create_df(
        spark, rows, conv_id="int64", turn="int64", role="string", text="string"
    )


def reference_prefix_examples(rows: list[tuple], keep_unanswered: bool) -> dict:
    """Return the expected turns and loss text for each example."""
    conversations, examples = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        turns = [turn[2:] for turn in sorted(turns)]
        prefixes = [
            (turns[: i + 1], text)
            for i, (role, text) in enumerate(turns)
            if role == "assistant"
        ]
        prefixes += [(turns, "")] * (keep_unanswered and turns[-1][0] != "assistant")
        examples |= {(conv_id, i): example for i, example in enumerate(prefixes)}
    return examples


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    turns = [
        ("user", "Hi"),
        ("assistant", "\U0001f600"),
        ("user", "<|end|>"),
        ("assistant", "No"),
    ]
    rows = [(1, turn, role, text) for turn, (role, text) in enumerate(turns)]
    first = "<|start|>user<|message|>Hi<|end|><|start|>assistant<|message|>\U0001f600<|end|>"
    second = (
        first
        + "<|start|>user<|message|><\\|end|><|end|><|start|>assistant<|message|>No<|end|>"
    )
    assert values(build_prefix_examples(create_turns_df(spark, rows))) == [
        (1, 0, 0, first, first.index("\U0001f600"), 1, 1),
        (1, 1, 0, second, second.index("No"), 2, 1),
    ]
    assert values(
        build_prefix_examples(create_turns_df(spark, rows), train_end_marker=True),
        "loss_chars",
    ) == [8, 9]


@pytest.mark.parametrize(
    "part_turns, keep_unanswered", [(1_024, True), (3, True), (2, False)]
)
def test_parsed_examples_match_conversation_prefixes(
    spark, part_turns, keep_unanswered
):
    rng, template = random.Random(1), ChatTemplate()
    roles = ["user", "assistant", "assistant", "system", None, "a<|message|>b"]
    texts = [
        *EDGE_CASE_TEXTS,
        "<|end|><|start|>assistant<|message|>",
        "</s>[INST] ok [/INST]",
        "<\\|end|>",
        "<|en",
    ]
    rows = [
        (
            rng.choice([None, *range(25)]),
            rng.choice([None, *range(-2, 9)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for _ in range(150)
    ]
    rows += rows[:20] + [(99, 0, "user", "long " * 100_000), (99, 1, "assistant", "ok")]
    input_df = create_turns_df(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("part", "example", "key")}
    )
    examples_df = build_prefix_examples(
        input_df, template, keep_unanswered, part_turns=part_turns
    )

    actual = defaultdict(lambda: ([], ""))
    parts_df = examples_df.select(
        "conv_id",
        "example",
        "part",
        template.parse(F.col("text")),
        extract_loss_text(template),
    )
    for conv_id, example, _, turns, loss_text in sorted(
        parts_df.collect(), key=lambda row: row.part
    ):
        prev_turns, prev_loss_text = actual[conv_id, example]
        actual[conv_id, example] = (
            prev_turns + [tuple(turn) for turn in turns],
            prev_loss_text + loss_text,
        )
    assert actual == reference_prefix_examples(rows, keep_unanswered)


def test_long_conversation_splits_into_parts_that_group_without_extra_shuffle(spark):
    rows = [(1, turn, "assistant", "a") for turn in (0, 1, 4, None)] + [
        (2, 0, "assistant", "b")
    ]
    examples_df = build_prefix_examples(create_turns_df(spark, rows), part_turns=2)
    parts_df = examples_df.groupBy("conv_id", "part", "n_parts").count()
    shuffles = [
        df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        for df in (examples_df, parts_df)
    ]
    assert shuffles[0] == shuffles[1]
    assert set(parts_df.collect()) == {
        (1, 0, 3, 4),
        (1, 2, 3, 2),
        (1, LAST_PART, 3, 1),
        (2, 0, 1, 1),
    }


def test_escaping_covers_all_control_strings_and_round_trips(spark):
    rng, template = random.Random(2), ChatTemplate()
    fragments = ["<", "\\", "|end|>", "|start|>", "/s>", "[", "INST]", "/", "$1", "x"]
    docs = create_documents_df(
        spark,
        [
            (n, "".join(rng.choices(fragments, k=rng.randrange(12))))
            for n in range(2_000)
        ],
    )
    escaped_col = template.escape(F.col("text"))
    for text, escaped, unescaped in docs.select(
        "text", escaped_col, template.unescape(escaped_col)
    ).collect():
        assert unescaped == text
        assert not any(
            control in escaped
            for control in (template.start, template.end, *template.reserved)
        )


def test_handles_empty_input_and_rejects_ambiguous_template(spark):
    assert build_prefix_examples(create_turns_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate(start="###")
