"""Convert conversations into training examples using prefix-target expansion."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lead,
    left,
    length,
    lit,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from starcast.llm.columns import null_to_empty
from starcast.session import get_shuffle_partitions

# Conversations with more examples than this are expanded across multiple tasks.
_EXAMPLES_PER_TASK = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `<turn>ROLE<text>TEXT</turn>` followed by a newline.

    Template tags inside a role or text are escaped by inserting a backslash after the `<`, even if
    backslashes are already there. Escaping is reversible and leaves all other text unchanged.
    """

    turn_tag: str = "turn"
    text_tag: str = "text"
    trainable_role: str = "assistant"

    def __post_init__(self) -> None:
        tags = {self.turn_tag, self.text_tag}
        if len(tags) < 2 or not all(
            re.fullmatch(r"\w+", tag, re.ASCII) for tag in tags
        ):
            raise ValueError("the tags must be two different words")

    @property
    def closing(self) -> str:
        return f"</{self.turn_tag}>\n"

    def escape(self, text: Column) -> Column:
        """Escape any template tags in the text."""
        return regexp_replace(text, f"<{self._before_tag}", r"<\\")

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        return regexp_replace(text, rf"<\\{self._before_tag}", "<")

    def render(self, role: Column, text: Column) -> Column:
        """Render one complete turn."""
        turn_prefix = lit(f"<{self.turn_tag}>")
        separator = lit(f"<{self.text_tag}>")
        return concat(
            turn_prefix,
            self.escape(role),
            separator,
            self.escape(text),
            lit(self.closing),
        )

    def parse(self, rendered: Column) -> Column:
        """Parse rendered turns into an array of (role, text) structs."""

        def parse_turn(turn: Column) -> Column:
            body = substr(turn, lit(len(f"<{self.turn_tag}>") + 1))
            role, text = (
                substring_index(body, f"<{self.text_tag}>", count) for count in (1, -1)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(array_remove(split(rendered, self.closing), ""), parse_turn)

    @property
    def _before_tag(self) -> str:
        return rf"(?=\\*+(?:/?{self.turn_tag}|{self.text_tag})>)"


def build_prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one training example per assistant turn, with all preceding turns as context.

    `turns` has the columns `conv_id`, `turn`, `role` and `text`. Each example has `conv_id`,
    `n_turns`, the rendered `text`, the code point range [`loss_start`, `loss_end`) of its final
    reply (the only trainable span), and `is_whole`, which is true if it covers the full
    conversation. With `keep_unanswered`, a conversation that does not end in a reply yields an
    extra example with the full conversation and an empty loss range.

    Examples from very long conversations are built across multiple tasks and flagged `is_spread`.
    The rest stay in their conversation's partition, so grouping them by `conv_id` needs no extra
    shuffle.

    Rows are ordered by turn, nulls last, with ties broken by role and text. Duplicate rows count as
    separate turns. A null role or text is treated as empty, and rows with a null id form one
    conversation. Nothing is truncated, so each conversation must fit in a single row, as must its
    last example. Other columns are ignored, and empty input produces empty output.
    """
    conversations = _render_conversations(turns, template, keep_unanswered)
    is_long = size("cuts") > _EXAMPLES_PER_TASK
    chunk_starts = sequence(lit(1), size("cuts"), lit(_EXAMPLES_PER_TASK))
    long_conversation_chunks = (
        conversations.filter(is_long)
        .withColumn("start", explode(chunk_starts))
        .withColumn("cuts", F.slice("cuts", col("start"), _EXAMPLES_PER_TASK))
        .repartition(get_shuffle_partitions(turns.sparkSession), "conv_id", "start")
        .drop("start")
        .withColumn("is_spread", lit(True))
    )
    short_conversations = conversations.filter(~is_long).withColumn(
        "is_spread", lit(False)
    )
    boundaries = short_conversations.union(long_conversation_chunks).select(
        "conv_id", "whole", "is_spread", inline("cuts")
    )
    loss_end = col("end") - len(template.closing)
    return boundaries.select(
        "conv_id",
        "n_turns",
        left("whole", "end").alias("text"),
        (loss_end - coalesce("reply_chars", lit(0))).alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_whole",
        "is_spread",
    )


def extract_trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = col("loss_start")
    end = col("loss_end")
    return template.unescape(substring("text", start + 1, end - start))


def _render_conversations(
    turns: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Render each conversation once into `whole`, with its example boundaries in `cuts`."""
    role, text = col("role"), col("text")
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), role, text
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rendered = template.render(role, text)
    reply_chars = when(role == template.trainable_role, length(template.escape(text)))
    turns_with_offsets = turns.select(
        "conv_id",
        "turn",
        null_to_empty(role).alias("role"),
        null_to_empty(text).alias("text"),
    ).select(
        "conv_id",
        rendered.alias("rendered"),
        reply_chars.alias("reply_chars"),
        row_number().over(turn_window).alias("n_turns"),
        F.sum(length(rendered)).over(cumulative_window).cast("int").alias("end"),
        lead(role).over(turn_window).isNull().alias("is_whole"),
    )
    is_example_end = col("reply_chars").isNotNull() | (
        col("is_whole") & lit(keep_unanswered)
    )
    boundary = when(is_example_end, struct("n_turns", "end", "reply_chars", "is_whole"))
    rendered_turns = sort_array(collect_list(struct("n_turns", "rendered")))["rendered"]
    return turns_with_offsets.groupBy("conv_id").agg(
        array_join(rendered_turns, "").alias("whole"),
        sort_array(collect_list(boundary)).alias("cuts"),
    )
