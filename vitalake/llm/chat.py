r"""Formatting conversations as training text with a loss mask, using only Spark expressions.

Consecutive turns with the same role are merged under one header, and each keeps its own ``<text>`` marker::

    <turn>user<text>Hello<text>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

A marker inside a text or role is escaped with a backslash after its ``<``, even if it already has backslashes
there. This prevents marker injection from user content and lets ``parse_turns`` recover every turn.

A null text or role is treated as empty. Turns are ordered by number, nulls last, with ties broken by role and then
text; duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Texts are never split or truncated.
Other columns are ignored, and empty input produces an empty result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.operators.frames import materialize
from vitalake.operators.lookup import lookup_join

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"

TURNS_PER_PART = 512
"""Conversations are formatted in parts of this many turns, so a very long one is distributed across tasks."""

_MARKER_TAIL = r"(\\*(?:turn|text|/turn)>)"


def escape(text: Column) -> Column:
    """Escape the markers in a text."""
    return F.regexp_replace(text, f"<{_MARKER_TAIL}", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"<\\{_MARKER_TAIL}", "<$1")


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``conv_id``, ``part``, ``text``, ``loss_spans``.

    Spans are end-exclusive code point offsets covering exactly the texts of ``loss_roles``. A conversation of up to
    ``turns_per_part`` rows becomes part 0 with ``is_whole`` set, regardless of turn numbering. Longer conversations
    are split into parts numbered from 0.
    """
    escaped_cols = (
        escape(F.coalesce(name, F.lit(""))).alias(name) for name in ("role", "text")
    )
    # Wrap the ID in a struct to make the join key null-safe.
    key = F.struct("conv_id").alias("key")
    keyed_turns = turns.select(
        key,
        F.struct(F.isnull("turn").alias("unnumbered"), "turn", *escaped_cols).alias(
            "said"
        ),
    )
    oversized_counts = materialize(
        keyed_turns.groupBy("key").count().where(F.col("count") > turns_per_part)
    )
    joined = lookup_join(keyed_turns, oversized_counts, ["key"], "left")
    single_part = _format_parts(
        joined.where("count IS NULL").withColumn("part", F.lit(0)), loss_roles
    )
    multi_part = _format_parts(
        _assign_parts(joined.where("count IS NOT NULL"), turns_per_part), loss_roles
    )
    return single_part.withColumn("is_whole", F.lit(True)).union(
        multi_part.withColumn("is_whole", F.lit(False))
    )


def parse_turns(text: Column | str) -> Column:
    """Parse formatted text into an array of ``role`` and ``text`` structs, reversing merging and escaping."""

    def parse_block(fields: Column) -> Column:
        role = unescape(fields[0]).alias("role")
        texts = F.slice(fields, 2, F.size(fields))
        return F.transform(
            texts, lambda turn_text: F.struct(role, unescape(turn_text).alias("text"))
        )

    blocks = F.regexp_extract_all(text, F.lit(f"(?s){TURN_START}(.*?){TURN_END}"))
    return F.flatten(
        F.transform(
            F.transform(blocks, lambda block: F.split(block, TEXT_START)), parse_block
        )
    )


def extract_loss_text(text: Column | str, loss_spans: Column | str) -> Column:
    """Concatenate the unescaped text of the loss spans, in order and without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substring(text, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")


def _assign_parts(keyed_turns: DataFrame, size: int) -> DataFrame:
    """Assign each turn a ``part`` by its position, without moving a whole conversation into one task.

    Duplicate rows are counted instead of sorted. Distinct rows are range-partitioned, and each partition's positions
    are offset by the cumulative count of the preceding partitions.
    """
    turn_counts = keyed_turns.groupBy("key", "said").agg(F.count("*").alias("copies"))
    partitioned = materialize(
        turn_counts.repartitionByRange("key", "said").withColumn(
            "range", F.spark_partition_id()
        )
    )
    totals = partitioned.groupBy("key", "range").agg(F.sum("copies").alias("total"))
    partition_offset = F.sum("total").over(
        Window.partitionBy("key").orderBy("range")
    ) - F.col("total")
    running_count = F.sum("copies").over(
        Window.partitionBy("key", "range").orderBy("said")
    )
    return (
        partitioned.join(
            totals.withColumn("before", partition_offset), ["key", "range"]
        )
        .withColumn("stop", F.col("before") + running_count)
        .withColumn(
            "part",
            F.expr(
                f"explode(sequence((stop - copies) DIV {size}, (stop - 1) DIV {size}))"
            ),
        )
        .withColumn(
            "copies",
            F.expr(
                f"least(stop, (part + 1) * {size}) - greatest(stop - copies, part * {size})"
            ),
        )
        .repartition("key", "part")
        .selectExpr("key", "part", "explode(array_repeat(said, int(copies))) AS said")
    )


def _format_parts(keyed_turns: DataFrame, loss_roles: Sequence[str]) -> DataFrame:
    grouped_turns = keyed_turns.groupBy("key", "part").agg(
        F.sort_array(F.collect_list("said")).alias("turns")
    )
    segments = F.flatten(
        F.transform(
            _merge_consecutive_turns(F.col("turns")),
            lambda block: _build_segments(block, loss_roles),
        )
    )
    return grouped_turns.withColumn("segments", segments).select(
        "key.conv_id",
        "part",
        F.array_join("segments.text", "").alias("text"),
        _loss_spans(F.col("segments")).alias("loss_spans"),
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into blocks of ``role`` and ``texts``."""

    def merge_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        extended_block = last_block.withField(
            "texts", F.array_append(last_block["texts"], turn["text"])
        )
        merged = F.array_append(F.slice(blocks, 1, F.size(blocks) - 1), extended_block)
        appended = F.array_append(
            blocks,
            F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts")),
        )
        return F.when(last_block["role"] == turn["role"], merged).otherwise(appended)

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        merge_turn,
    )


def _build_segments(block: Column, loss_roles: Sequence[str]) -> Column:
    """Convert a block into text segments to concatenate, each flagged with whether it contributes to the loss."""

    def markup_segment(text: Column) -> Column:
        return F.struct(text.alias("text"), F.lit(False).alias("loss"))

    def turn_segments(text: Column) -> Column:
        content = F.struct(
            text.alias("text"), block["role"].isin(list(loss_roles)).alias("loss")
        )
        return F.array(markup_segment(F.lit(TEXT_START)), content)

    header = F.array(markup_segment(F.concat(F.lit(TURN_START), block["role"])))
    return F.concat(
        header,
        F.flatten(F.transform(block["texts"], turn_segments)),
        F.array(markup_segment(F.lit(TURN_END))),
    )


def _loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        end = acc["position"] + F.length(segment["text"])
        appended = F.array_append(
            acc["spans"], F.struct(acc["position"].alias("start"), end.alias("end"))
        )
        return F.struct(
            end.alias("position"),
            F.when(segment["loss"], appended).otherwise(acc["spans"]).alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(
        segments,
        F.struct(F.lit(0).alias("position"), empty_spans.alias("spans")),
        add_segment,
    )["spans"]
