"""Format conversations as training examples by prefix-target expansion, using only DataFrame operations.

The chat template is ``<s>``, then for each turn ``<|role|>``, a newline, the text and ``</s>``.
Roles and texts are escaped by inserting a backslash after every backslash and after the first character of
every control string. This prevents a text from injecting a turn, and unescaping restores it exactly.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lead,
    length,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from starhouse.llm.documents import text_or_empty

BEGIN = "<s>"
ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>"

# The template's own markers, plus the instruction markers reserved by tokenizers of the same family.
CONTROL_STRINGS = (BEGIN, TURN_END, ROLE_START, ROLE_END.strip(), "[INST]", "[/INST]")

TRAINED_ROLE = "assistant"

# Conversations with more examples are split into groups of this size and repartitioned to avoid skew.
EXAMPLES_PER_GROUP = 16


def escape(text: Column) -> Column:
    """Escape backslashes and control strings in a text column."""
    control_pattern = "|".join(
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
    return regexp_replace(text, rf"\\|{control_pattern}", r"$0\\")


def unescape(text: Column) -> Column:
    """Remove the backslashes inserted by ``escape``."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def expand_examples(
    turns: DataFrame, keep_unanswered: bool = False, train_turn_end: bool = False
) -> DataFrame:
    """Build one example per assistant turn, with all earlier turns as context and only that reply in the loss span.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept as separate turns. A null ``conv_id`` is grouped like any other value.
    Other input columns are ignored. The last example contains the full conversation, so a conversation must
    fit in one row. Total example size is quadratic in conversation length, so examples are spread across tasks.

    Args:
        turns: Rows with ``conv_id``, ``turn``, ``role`` and ``text``.
        keep_unanswered: Emit an extra example with an empty loss span for a conversation that does not end
            in a reply, so that no turn is dropped.
        train_turn_end: Include the reply's end-of-turn marker in the loss span.

    Returns:
        ``conv_id``, ``example`` (zero-based), ``is_last``, ``text``, and the loss span as ``loss_start``
        (zero-based offset in code points) and ``loss_length``.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    conversation_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    turns = turns.withColumns(
        {
            "place": row_number().over(turn_window),
            "is_last": lead(lit(1)).over(turn_window).isNull(),
            "is_long": count_if(col("role") == TRAINED_ROLE).over(conversation_window)
            > EXAMPLES_PER_GROUP,
        }
    )
    short, long = (
        _split_into_example_groups(
            _render_transcripts(
                turns.filter(col("is_long") == is_long), keep_unanswered, train_turn_end
            )
        )
        for is_long in (False, True)
    )
    examples = short.union(long.repartition("conv_id", "first")).select(
        "*", posexplode("cuts").alias("place", "cut")
    )
    return examples.selectExpr(
        "conv_id",
        "first + place AS example",
        "first + place = examples - 1 AS is_last",
        "left(whole, int(cut.end)) AS text",
        "cut.loss_start",
        "cut.loss_length",
    )


def parse_turns(text: Column) -> Column:
    """Parse an example into an array of (``role``, ``text``) structs."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(ROLE_START) + 1)), re.escape(ROLE_END), 2)
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    turns = split(substr(text, lit(len(BEGIN) + 1)), re.escape(TURN_END))
    return transform(array_remove(turns, ""), parse_turn)


def trained_text() -> Column:
    """Return the unescaped text of an example's loss span."""
    return unescape(
        substr(
            "text", (col("loss_start") + 1).cast("int"), col("loss_length").cast("int")
        )
    )


def _render_transcripts(
    turns: DataFrame, keep_unanswered: bool, train_turn_end: bool
) -> DataFrame:
    """Render each conversation once as ``whole``, with each example's end offset and loss span in ``cuts``."""
    header = concat(lit(ROLE_START), escape(col("role")), lit(ROLE_END))
    turns = turns.select(
        "conv_id",
        "place",
        "is_last",
        (col("role") == TRAINED_ROLE).alias("is_reply"),
        length(header).alias("header_chars"),
        concat(header, escape(col("text")), lit(TURN_END)).alias("written"),
    ).withColumn("chars", length("written").cast("long"))

    running_window = (
        Window.partitionBy("conv_id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum("chars").over(running_window) + len(BEGIN)
    body_length = col("chars") - col("header_chars")
    loss_length = when(
        col("is_reply"), body_length - (0 if train_turn_end else len(TURN_END))
    ).otherwise(0)
    span = struct(
        end.alias("end"),
        (end - body_length).alias("loss_start"),
        loss_length.alias("loss_length"),
    )
    turns = turns.withColumn(
        "cut", when(col("is_reply") | (col("is_last") & lit(keep_unanswered)), span)
    )

    rendered_turns = array_join(
        sort_array(collect_list(struct("place", "written")))["written"], ""
    )
    conversations = turns.groupBy("conv_id").agg(
        concat(lit(BEGIN), rendered_turns).alias("whole"),
        sort_array(collect_list("cut")).alias("cuts"),
    )
    return conversations.filter("size(cuts) > 0")


def _split_into_example_groups(conversations: DataFrame) -> DataFrame:
    group_starts = explode(sequence(lit(0), size("cuts") - 1, lit(EXAMPLES_PER_GROUP)))
    return conversations.withColumn("first", group_starts).withColumns(
        {
            "examples": size("cuts"),
            "cuts": F.slice("cuts", col("first") + 1, EXAMPLES_PER_GROUP),
        }
    )
