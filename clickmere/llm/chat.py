"""Format conversations for training, with a loss flag on every text segment.

The template is a finite-state machine whose state is the previous turn's role. Conversations are
split into buckets of consecutive turn numbers (the ``stretch`` column), so a very long one is
distributed across many tasks. Each bucket's initial state and turn offset are computed from one
summary row per bucket.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    floor,
    lag,
    least,
    length,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from clickmere.functions.compose import named_struct
from clickmere.llm.batches import arrow_schema, split_batches, text_or_empty
from clickmere.llm.chat_template import PLAIN_TEMPLATE, ChatTemplate

AUDIT_COLUMNS = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_misplaced long"""
AUDITS_PER_BATCH = 4_096


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = PLAIN_TEMPLATE,
    stretch_turns: int = 1_024,
) -> DataFrame:
    """Return ``conv_id``, 0-based ``position``, ``role``, ``valid`` and ``segments`` per turn.

    ``valid`` indicates whether the template allows this role after the previous one. Invalid turns
    are still formatted, so the caller decides what to drop. Concatenating the text of the
    ``segments`` in ``position`` order gives the formatted conversation.

    Rows are ordered by ``turn`` (nulls last), then role and text; duplicates are separate turns.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    formatted = _run_state_machine(turns, template, stretch_turns)
    return formatted.select("stretch.conv_id", "position", "role", "valid", "segments")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = PLAIN_TEMPLATE,
    stretch_turns: int = 1_024,
) -> DataFrame:
    """Combine the ``format_turns`` segments into ``text`` and ``loss_spans`` per conversation.

    Spans have ``start`` and ``stop`` character offsets, and ``n_misplaced`` counts invalid turns.
    To bound row size, a conversation spanning several buckets is flagged ``is_split`` and split
    into rows of at most ``stretch_turns`` turns, with ``position`` giving their order.
    """
    turn = struct("position", "segments")
    parts = _run_state_machine(turns, template, stretch_turns).groupBy(
        "stretch", "part", "is_split"
    )
    parts = parts.agg(
        F.min("position").alias("position"),
        flatten(sort_array(collect_list(turn))["segments"]).alias("segments"),
        count_if(~col("valid")).alias("n_misplaced"),
    )
    return parts.select(
        *("stretch.conv_id", "position", "is_split", "n_misplaced"),
        array_join("segments.text", "").alias("text"),
        _loss_spans(col("segments")).alias("loss_spans"),
    )


def audit_formatting(
    formatted: DataFrame, template: ChatTemplate = PLAIN_TEMPLATE
) -> DataFrame:
    """Parse the output of ``format_conversations`` and return ``AUDIT_COLUMNS`` per conversation.

    ``turns_sha256`` hashes each parsed turn as role, newline, text, newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. Hashes matching those of the input
    prove that formatting was lossless. Hashing is sequential, so the rows of a split conversation
    are shuffled to one task, where they are streamed in order rather than held in memory.
    """
    schema = arrow_schema(AUDIT_COLUMNS)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record for batch in split_batches(batches) for record in batch.to_pylist()
        )
        audits = (
            {"conv_id": conv_id, **_audit_conversation(rows, template)}
            for conv_id, rows in groupby(records, itemgetter("conv_id"))
        )
        for rows in batched(audits, AUDITS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    split_df = formatted.filter("is_split").repartition("conv_id")
    sorted_df = split_df.sortWithinPartitions("conv_id", "position")
    return (
        formatted.filter("NOT is_split")
        .union(sorted_df)
        .mapInArrow(audit_partition, AUDIT_COLUMNS)
    )


def _run_state_machine(
    turns: DataFrame, template: ChatTemplate, stretch_turns: int
) -> DataFrame:
    conv_id = col("conv_id").cast("long").alias("conv_id")
    turn = col("turn").cast("long")
    bucket = struct(conv_id, floor(turn / stretch_turns).alias("number")).alias(
        "stretch"
    )
    rows = turns.select(
        bucket, turn.alias("turn"), text_or_empty("role"), text_or_empty("text")
    )

    last_role = F.max(struct(col("turn").isNull(), "turn", "role"))["role"]
    summaries = rows.groupBy("stretch").agg(
        count("*").alias("n"), last_role.alias("last")
    )
    conv_window = Window.partitionBy("stretch.conv_id")
    ordered_conv_window = conv_window.orderBy(asc_nulls_last("stretch.number"))
    bucket_states = summaries.select(
        "stretch",
        (F.sum("n").over(ordered_conv_window) - col("n")).alias("turns_before"),
        lag("last").over(ordered_conv_window).alias("state_before"),
        (F.sum("n").over(conv_window) > least("n", lit(stretch_turns))).alias(
            "is_split"
        ),
    )

    bucket_window = Window.partitionBy("stretch").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    index_in_bucket = row_number().over(bucket_window) - 1
    indexed_turns = rows.join(
        bucket_states.filter("is_split"), "stretch", "left"
    ).withColumns(
        {
            "position": coalesce("turns_before", lit(0)) + index_in_bucket,
            "part": floor(index_in_bucket / stretch_turns),
            "state": coalesce(lag("role").over(bucket_window), "state_before"),
            "is_split": col("is_split").isNotNull(),
        }
    )
    is_valid = template.allows(col("position") == 0, col("state"), col("role"))
    segments = template.segments(col("role"), col("text"))
    return indexed_turns.withColumns({"valid": is_valid, "segments": segments})


def _loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        stop = acc["stop"] + length(segment["text"])
        extended_spans = array_append(
            acc["spans"], named_struct(start=acc["stop"], stop=stop)
        )
        spans = when(segment["loss"], extended_spans).otherwise(acc["spans"])
        return named_struct(stop=stop, spans=spans)

    empty_spans = array().cast("array<struct<start: int, stop: int>>")
    return aggregate(
        segments, named_struct(stop=lit(0), spans=empty_spans), add_segment
    )["spans"]


def _audit_conversation(rows: Iterator[dict], template: ChatTemplate) -> dict:
    counts = dict.fromkeys(
        ["n_turns", "loss_chars", "formatted_chars", "n_misplaced"], 0
    )
    turns_hash, loss_hash = sha256(), sha256()
    for row in rows:
        for role, text in template.parse(row["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in row["loss_spans"]:
            loss_text = template.unescape(row["text"][span["start"] : span["stop"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(row["text"])
        counts["n_misplaced"] += row["n_misplaced"]
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
