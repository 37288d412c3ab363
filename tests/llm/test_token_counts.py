"""Test incremental token counts against full re-tokenization of each text."""

import os
import random

import pytest
import tiktoken

from starcast.llm.segment_tree import Segmenter, SegmentTree
from starcast.llm.tables import read_table
from starcast.llm.token_counts import (
    PRE_TOKEN_PATTERN,
    TokenCounter,
    read_ranks,
    with_edits,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
)

PLAIN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
LOG_DDL = "doc_id bigint, step int, start int, length int, insert string"


def make_encoder(pattern: str):
    ranks = read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def encode():
    return make_encoder(PLAIN_PATTERN)


@pytest.fixture(scope="module")
def counter(spark):
    return TokenCounter(spark)


def test_counts_match_full_tokenization(spark, small_dir, counter, encode):
    rows = counter.count(read_table(spark, small_dir, "documents")).collect()
    assert [row.n_tokens for row in rows] == [len(encode(row.text)) for row in rows]


@pytest.mark.parametrize("segment_chars", [1, 4, 30])
def test_segment_tree_totals_are_correct_after_random_edits(encode, segment_chars):
    rng = random.Random(segment_chars)
    segmenter = Segmenter(make_encoder(PRE_TOKEN_PATTERN), segment_chars)
    fragments = [
        *" \n\t\xa0\x1c\u3000'.,/_。s7é語😀",
        "  ",
        "\n\n",
        "the",
        "ll",
        "...",
        " " * 257,
    ]
    text, tree = "", SegmentTree.of([])
    for _ in range(3000):
        start = rng.randint(0, len(text))
        end = min(start + rng.choice([0, 0, 1, 3, 400]), len(text))
        replacement = "".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 15])))
        expected = text[:start] + replacement + text[end:]
        text, _ = tree.replace(text, start, end, replacement, segmenter)
        assert (text, tree.chars[1], tree.tokens[1]) == (
            expected,
            len(text),
            len(encode(text)),
        )


def test_edge_case_rows_and_edits_match_documented_behavior(spark, counter, encode):
    long_text = generate_text(0, 200_000)
    rows = [
        (1, "a cat"),
        (1, "a cat"),
        (2, None),
        (3, None),
        (None, ""),
        (4, long_text),
    ]
    edit_log = [
        (1, 2, 0, 1, "the"),
        (1, 1, 99, 99, "s<|endoftext|>"),
        (1, 3, None, 1, "x"),
    ]
    edit_log += [
        (2, 1, -5, None, "new"),
        (None, 1, 0, 0, "x"),
        (4, 1, 500_000, 3, None),
    ]
    docs_with_counts = counter.count(documents(spark, rows))
    edited_rows = counter.apply_edits(
        with_edits(docs_with_counts, spark.createDataFrame(edit_log, LOG_DDL))
    ).collect()
    expected = [(1, "the cats<|endoftext|>")] * 2 + [(2, "new"), (3, None), (None, "")]
    expected.append((4, long_text[:500_000] + long_text[500_003:]))
    assert_rows_equal(
        [(row.doc_id, row.text, row.n_tokens) for row in edited_rows],
        [(doc_id, text, len(encode(text or ""))) for doc_id, text in expected],
    )
    assert max(row.encoded_chars for row in edited_rows) < 600
    assert_colliding_columns_preserved(edited_rows)


def test_counts_tokens_in_long_whitespace_run(spark, counter):
    assert (
        counter.count(documents(spark, [(1, " " * 2_000_000)])).first().n_tokens
        == 2_000_000
    )


def test_empty_input_returns_no_rows(spark, counter):
    docs_with_edits = with_edits(
        counter.count(documents(spark, [])), spark.createDataFrame([], LOG_DDL)
    )
    assert counter.apply_edits(docs_with_edits).collect() == []
