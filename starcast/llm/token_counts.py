"""Exact token counts, updated incrementally as documents are edited.

The corpus is encoded once, and each document stores a small `token_tree` alongside its text. Later
cleaning passes re-encode only the affected segments. Neither step requires a shuffle.
"""

import base64
import os
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, collect_list, sort_array, struct

from starcast.llm.columns import null_to_empty
from starcast.llm.joins import join_results
from starcast.llm.segment_tree import Segmenter, SegmentTree
from starcast.operators.skew import unique_column_name

# Standard pre-tokenization pattern for byte-level BPE. Long whitespace runs are consumed in blocks,
# which matches the same text without overflowing the regex engine's stack.
PRE_TOKEN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s+"
)

EDITS_DDL = "array<struct<start: bigint, length: bigint, insert: string>>"
_TREE_DDL = "struct<chars: array<int>, tokens: array<int>>"
_TREE_ARROW_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)


class TokenCounter:
    """Counts byte-level BPE tokens in segments of roughly `segment_chars` characters.

    `ranks_path` is a BPE rank file on the driver and defaults to `byte_bpe_50k.tiktoken` in
    `TOKENIZER_DIR`. The vocabulary is broadcast. Special tokens are treated as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str = "", segment_chars: int = 256
    ):
        path = ranks_path or os.path.join(
            os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
        )
        ranks = spark.sparkContext.broadcast(read_ranks(path))
        self._new_segmenter = partial(_build_segmenter, ranks, max(segment_chars, 1))

    def count(self, docs: DataFrame) -> DataFrame:
        """Encode each `text` in full and add the `token_tree` and `n_tokens` columns.

        Null and empty texts have zero tokens. Rows are processed independently, so ids may be null
        or duplicated. Other columns pass through, and empty input returns no rows.
        """
        new_segmenter = self._new_segmenter

        @arrow_udf(_TREE_DDL)
        def build_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            segmenter = new_segmenter()
            for texts in batches:
                trees = (
                    SegmentTree.of(segmenter.leaves(text.as_py())) for text in texts
                )
                yield pa.array(map(vars, trees), _TREE_ARROW_TYPE)

        return _with_token_count(
            docs.withColumn("token_tree", build_trees(null_to_empty("text")))
        )

    def apply_edits(self, docs: DataFrame) -> DataFrame:
        """Apply each row's `edits`, update `text`, `token_tree` and `n_tokens`, and drop `edits`.

        An edit replaces `length` code points at zero-based offset `start` with `insert`. Edits are
        applied in order, each to the previous result, and are clamped to the text's bounds. A null
        `length` or `insert` is treated as empty, and an edit with a null `start` is skipped. A null
        text is treated as empty when edited and otherwise stays null. `encoded_chars` reports the
        number of re-encoded characters.
        """
        new_segmenter = self._new_segmenter
        result_type = pa.struct(
            {
                "text": pa.string(),
                "token_tree": _TREE_ARROW_TYPE,
                "encoded_chars": pa.int64(),
            }
        )

        @arrow_udf(
            f"struct<text: string, token_tree: {_TREE_DDL}, encoded_chars: bigint>"
        )
        def edit_documents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            segmenter = new_segmenter()
            for batch in batches:
                edited = (_edited(segmenter, **row.as_py()) for row in batch)
                yield pa.array(edited, result_type, size=len(batch))

        temp_col = unique_column_name("_edited", docs)
        edited = docs.withColumn(
            temp_col, edit_documents(struct("text", "token_tree", "edits"))
        )
        updated = edited.withColumns(
            {field.name: col(temp_col)[field.name] for field in result_type}
        )
        return _with_token_count(updated.drop(temp_col, "edits"))


def with_edits(docs: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add each document's `edits` from a log of `doc_id`, `step`, `start`, `length`, `insert`.

    Edits are sorted by step, with ties broken by the other fields. Rows with a null id are ignored.
    """
    edit = struct("start", "length", "insert").alias("edit")
    edits = sort_array(collect_list(struct("step", edit)))["edit"].cast(EDITS_DDL)
    return join_results(
        docs, col("doc_id"), edit_log.groupBy("doc_id").agg(edits.alias("edits"))
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


def _build_segmenter(ranks: Broadcast, segment_chars: int) -> Segmenter:
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=PRE_TOKEN_PATTERN,
        mergeable_ranks=ranks.value,
        special_tokens={},
    )
    return Segmenter(encoding.encode_ordinary, segment_chars)


def _with_token_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_tokens", col("token_tree")["tokens"][1].cast("long"))


def _edited(
    segmenter: Segmenter, text: str | None, token_tree: dict, edits: list | None
) -> tuple:
    tree, encoded_chars = SegmentTree(**token_tree), 0
    for edit in edits or []:
        if edit is None or edit["start"] is None:
            continue
        text = text or ""
        bounds = edit["start"], edit["start"] + max(edit["length"] or 0, 0)
        start, end = (min(max(pos, 0), len(text)) for pos in bounds)
        text, region_chars = tree.replace(
            text, start, end, edit["insert"] or "", segmenter
        )
        encoded_chars += region_chars
    return text, vars(tree), encoded_chars
