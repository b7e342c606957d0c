"""Round-trip tests for chat formatting. All conversations are synthetic."""

from dataclasses import replace
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit, spark_partition_id

from clickmere.llm.chat import audit_formatting, format_conversations, format_turns
from clickmere.llm.chat_template import PLAIN_TEMPLATE, ChatTemplate, Role
from clickmere.llm.tables import SCHEMAS
from tests.rows import collect_sorted_tuples

CONVERSATIONS_SCHEMA = SCHEMAS["conversations"]
FRAGMENTS = [
    *"\\#<>|\n $é😀",
    "###",
    "</turn>",
    "</turn",
    "### Assistant: ",
    "<|end|>",
    "\\E",
]
BRACKET_TEMPLATE = ChatTemplate(
    roles={
        "user": Role("<|user|>", ("assistant",)),
        "assistant": Role("<|bot|>", (), loss=True),
    },
    openers=("user",),
    end="<|end|>",
    control_strings=("<|",),
    other_header="<|other|>",
    gap="",
    end_loss=True,
)


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_segment_loss_flags_match_template(frame):
    turns = frame(
        CONVERSATIONS_SCHEMA, [(1, 0, "user", "a <|bot|>"), (1, 1, "assistant", "b\\")]
    )
    segments = (
        format_turns(turns, BRACKET_TEMPLATE)
        .orderBy("position")
        .select(inline("segments"))
    )
    assert [(row.text, row.loss) for row in segments.collect() if row.text] == [
        *[("<|user|>", False), ("a <\\|bot|>", False), ("<|end|>", False)],
        *[("<|bot|>", False), ("b\\\\", True), ("<|end|>", True)],
    ]


@pytest.mark.parametrize("template", [PLAIN_TEMPLATE, BRACKET_TEMPLATE])
def test_arbitrary_text_and_roles_round_trip(frame, template):
    rng = Random(2)

    def fuzz_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(8)))

    turns = [
        (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
        for _ in range(2_000)
    ]
    turns.append(("assistant", "#\\</turn>" * 300_000))
    df = frame(CONVERSATIONS_SCHEMA, [(1, i, *turn) for i, turn in enumerate(turns)])
    formatted = collect_sorted_tuples(
        format_turns(df, template), "position", "segments"
    )
    segments = [segment for _, turn_segments in formatted for segment in turn_segments]

    assert (
        list(template.parse("".join(segment["text"] for segment in segments))) == turns
    )
    contents = [segment["text"] for segment in segments if segment["kind"] == "content"]
    control_strings = (template.end, *template.control_strings)
    assert not any(
        control in content for content in contents for control in control_strings
    )


@pytest.mark.parametrize("stretch_turns", [1, 4, 1_024])
def test_validation_state_propagates_across_chunks(
    frame, many_partitions, stretch_turns
):
    cases = [
        (-9, "system", True),
        (0, "user", True),
        (3, "user", False),
        (4, "assistant", True),
    ]
    cases += [
        (50, "tool", True),
        (51, "system", False),
        (52, None, False),
        (53, "user", False),
    ]
    cases += [(60, "assistant", True), (60, "user", True), (None, "assistant", True)]
    rows = [
        (conv_id, turn, role, "") for conv_id in (None, 1) for turn, role, _ in cases
    ]
    turns = frame(CONVERSATIONS_SCHEMA, [(2, 7, "assistant", None), *rows[::-1]])
    actual = collect_sorted_tuples(
        format_turns(turns, stretch_turns=stretch_turns), "conv_id", "position", "valid"
    )
    expected = [
        (conv_id, i, turn[2]) for conv_id in (None, 1) for i, turn in enumerate(cases)
    ]
    assert actual == [*expected, (2, 0, False)]


def test_long_conversation_spans_partitions_and_yields_one_audit_row(
    spark, many_partitions
):
    role = "if(id % 2 = 0, 'user', 'assistant') AS role"
    turns = spark.range(30_000).selectExpr(
        "1 AS conv_id", "id AS turn", role, "string(id) AS text"
    )
    formatted = format_conversations(turns)
    assert formatted.count() == 30
    assert formatted.groupBy(spark_partition_id()).agg(F.max("position")).count() > 4
    loss_text = "".join(map(str, range(1, 30_000, 2)))
    audit = collect_sorted_tuples(
        audit_formatting(formatted), "n_turns", "loss_sha256", "n_misplaced"
    )
    assert audit == [(30_000, digest(loss_text), 0)]


def test_formats_text_with_loss_spans_and_chunks_duplicate_turns(frame):
    rows = [
        (1, 0, "user", "😀"),
        (1, 1, "assistant", "ab"),
        *[(2, 0, "assistant", "c")] * 3,
    ]
    formatted = format_conversations(
        frame(CONVERSATIONS_SCHEMA, rows), BRACKET_TEMPLATE, stretch_turns=2
    )
    spans = formatted.selectExpr(
        "* EXCEPT (loss_spans)", "loss_spans.start", "loss_spans.stop"
    )
    assert collect_sorted_tuples(spans) == [
        (1, 0, False, 0, "<|user|>😀<|end|><|bot|>ab<|end|>", [23, 25], [25, 32]),
        (2, 0, True, 2, "<|bot|>c<|end|>" * 2, [7, 8, 22, 23], [8, 15, 23, 30]),
        (2, 2, True, 1, "<|bot|>c<|end|>", [7, 8], [8, 15]),
    ]


def test_audit_checksums_match_input(frame):
    rows = [
        (1, 0, "user", None),
        *[(1, 1, "assistant", "😀###\\")] * 2,
        (None, None, None, None),
    ]
    turns = frame(CONVERSATIONS_SCHEMA, rows).withColumns(
        {"position": lit(9), "stretch": lit("mine")}
    )
    full_text, loss_text = "user\n\n" + "assistant\n😀###\\\n" * 2, "😀###\\" * 2
    formatted_text = "### User: </turn>\n" + "### Assistant: 😀#\\##\\\\</turn>\n" * 2
    assert collect_sorted_tuples(audit_formatting(format_conversations(turns))) == [
        (None, 1, digest("\n\n"), 0, digest(""), len("### Role: </turn></turn>\n"), 1),
        (1, 3, digest(full_text), 10, digest(loss_text), len(formatted_text), 1),
    ]
    assert audit_formatting(format_conversations(turns.limit(0))).isEmpty()


@pytest.mark.parametrize(
    "change", [{"end": "##"}, {"control_strings": ("#",)}, {"other_header": "### User"}]
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(PLAIN_TEMPLATE, **change)


def test_parse_rejects_trailing_text():
    with pytest.raises(ValueError, match="character 19"):
        list(PLAIN_TEMPLATE.parse("### User: a</turn>\nstray"))
