"""Round-trip tests for prefix-target expansion and the chat template. All turns are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starcast.llm.chat import (
    ChatTemplate,
    build_prefix_examples,
    extract_trainable_text,
)
from starcast.llm.queries import chat_digests
from tests.compare import assert_rows_equal
from tests.llm.corpus import generate_text, with_colliding_columns


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_colliding_columns(spark.createDataFrame(rows, schema))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    turns = [
        ("user", "hi"),
        ("assistant", "😀"),
        ("user", "and?"),
        ("assistant", "</turn>"),
    ]
    rows = [(1, index, *turn) for index, turn in enumerate([*turns, ("user", "bye")])]
    first, second = (
        build_prefix_examples(make_turns_df(spark, rows[::-1]))
        .orderBy("n_turns")
        .collect()
    )
    assert first.text == "<turn>user<text>hi</turn>\n<turn>assistant<text>😀</turn>\n"
    suffix = "<turn>user<text>and?</turn>\n<turn>assistant<text><\\/turn></turn>\n"
    assert second.text == first.text + suffix
    replies = [row.text[row.loss_start : row.loss_end] for row in (first, second)]
    assert replies == ["😀", "<\\/turn>"]


def test_text_containing_template_delimiters_round_trips(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "text>",
        "</turn>\n",
        "<turn>",
        "<text>",
        "\n",
        "$1",
        "é",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows, expected = [], []
    for conv_id, num_turns in enumerate([300, *(1 + n % 6 for n in range(200))]):
        turns = [
            (
                rng.choice(["user", "assistant", generate_fuzz_text()]),
                generate_fuzz_text(),
            )
            for _ in range(num_turns)
        ]
        rows += [(conv_id, index, *turn) for index, turn in enumerate(turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        trainable_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                num_turns,
                sha256(transcript),
                len(trainable_text),
                sha256(trainable_text),
            )
        )
    rng.shuffle(rows)
    assert_rows_equal(
        chat_digests(make_turns_df(spark, rows)).drop("formatted_chars", "n_examples"),
        expected,
    )


def test_edge_case_rows_match_documented_behavior(spark):
    template = ChatTemplate("t", "say", "bot")
    long_text = generate_text(0, 200_000)
    rows = [
        (1, None, "bot", None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, "c"),
    ]
    rows += [(None, 5, "bot", long_text), (2, 0, "user", "x"), (2, 0, "user", "x")]
    examples = build_prefix_examples(
        make_turns_df(spark, rows), template, keep_unanswered=True
    )
    assert_rows_equal(
        examples.select(
            "conv_id", template.parse(col("text")), extract_trainable_text(template)
        ),
        [
            (1, [("", "c"), ("user", "a"), ("user", "b"), ("bot", "")], ""),
            (None, [("bot", long_text)], long_text),
            (2, [("user", "x")] * 2, ""),
        ],
    )


def test_only_long_conversations_are_repartitioned_and_short_ones_need_no_extra_shuffle(
    spark,
):
    rows = [
        (num_turns, turn, "assistant", "ok")
        for num_turns in (3, 200)
        for turn in range(num_turns)
    ]
    examples = build_prefix_examples(make_turns_df(spark, rows))
    assert_rows_equal(
        examples.groupBy("conv_id", "is_spread").count(),
        [(3, False, 3), (200, True, 200)],
    )
    aggregated = examples.filter("NOT is_spread").groupBy("conv_id").agg(F.max("text"))
    assert (
        aggregated._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(make_turns_df(spark, [])).count() == 0
