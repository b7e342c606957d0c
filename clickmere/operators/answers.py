"""Schema validation for structured LLM responses."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, exists, lit, when

from clickmere.functions.numbers import read_double
from clickmere.functions.strict_json import has_type, is_absent, parse_object
from clickmere.functions.text import has_code_fence, strip_code_fences
from clickmere.operators.columns import with_columns_once

RISK_LEVELS = ("low", "medium", "high")
VALID = "valid"


class FieldKind(NamedTuple):
    """The parsing and validation rule for a field.

    ``read`` converts the JSON value to a typed column, or null if it is invalid. ``fault`` is the
    error code reported for invalid values. ``description`` tells the model what is expected.
    """

    read: Callable[[Column], Column]
    fault: str
    description: str


def _read_text(member: Column) -> Column:
    return when(has_type(member, "STRING"), member.try_cast("string"))


def _read_risk(member: Column) -> Column:
    text = member.try_cast("string")
    return when(text.isin(*RISK_LEVELS), text)


def _read_confidence(member: Column) -> Column:
    number = read_double(member.try_cast("string"))
    return when(number.between(0, 1), number)


def _read_grade(member: Column) -> Column:
    number = read_double(member.try_cast("string"))
    return when(number.isin(1, 2, 3, 4, 5), number).cast("int")


def _read_flag(member: Column) -> Column:
    return when(has_type(member, "BOOLEAN"), member.try_cast("boolean"))


TEXT_FIELD = FieldKind(_read_text, "bad_text", "a string")
RISK_FIELD = FieldKind(
    _read_risk, "bad_risk_level", 'exactly "low", "medium" or "high"'
)
CONFIDENCE_FIELD = FieldKind(_read_confidence, "bad_confidence", "a number from 0 to 1")
GRADE_FIELD = FieldKind(_read_grade, "bad_score", "a whole number from 1 to 5")
FLAG_FIELD = FieldKind(_read_flag, "bad_flag", "true or false")

# If a response has several validation errors, the first in this order is reported.
_VALIDATION_ORDER = (TEXT_FIELD, RISK_FIELD, CONFIDENCE_FIELD, GRADE_FIELD, FLAG_FIELD)

AnswerSchema = Mapping[str, FieldKind]

INSIGHT_SCHEMA: AnswerSchema = {
    "event_summary": TEXT_FIELD,
    "user_intent": TEXT_FIELD,
    "risk_level": RISK_FIELD,
    "risk_explanation": TEXT_FIELD,
    "confidence": CONFIDENCE_FIELD,
}
RAG_SCHEMA: AnswerSchema = {
    **INSIGHT_SCHEMA,
    "related_incident": TEXT_FIELD,
    "recommended_action": TEXT_FIELD,
    "source_document": TEXT_FIELD,
}
VERDICT_SCHEMA: AnswerSchema = {
    "relevance_score": GRADE_FIELD,
    "groundedness_score": GRADE_FIELD,
    "completeness_score": GRADE_FIELD,
    "hallucination_risk": RISK_FIELD,
    "hallucination_detected": FLAG_FIELD,
    "evaluation_summary": TEXT_FIELD,
    "recommended_improvement": TEXT_FIELD,
}

TASK_SCHEMAS = {"insight": INSIGHT_SCHEMA, "rag": RAG_SCHEMA}


def is_valid() -> Column:
    """Return whether a response passed validation."""
    return col("outcome") == VALID


def validate(responses: DataFrame, schema: AnswerSchema) -> DataFrame:
    """Parse ``raw_response`` and add the schema fields, an ``outcome`` and a ``fenced`` flag.

    After stripping code fences, a valid response is exactly one JSON object with every schema
    field; extra keys are ignored. For invalid responses, all fields are null and ``outcome``
    holds the first validation error. No rows are dropped. Supports streaming DataFrames.
    """
    raw = col("raw_response")
    cleaned = col("_cleaned")
    body = col("_body")
    parsed = responses.withColumn("_cleaned", strip_code_fences(raw))
    parsed = parsed.withColumn("_body", parse_object(cleaned, list(schema), "variant"))
    members = {name: col(f"_body.{name}") for name in schema}
    structure_error = (
        when(cleaned.isNull() | (cleaned == ""), "empty")
        .when(body.isNull(), "not_an_object")
        .when(exists(array(*members.values()), is_absent), "missing_field")
    )
    fields = {name: kind.read(members[name]) for name, kind in schema.items()}
    typed = with_columns_once(parsed, **fields, outcome=structure_error).drop(
        "_cleaned", "_body"
    )

    field_order = sorted(schema, key=lambda name: _VALIDATION_ORDER.index(schema[name]))
    errors = (when(col(name).isNull(), schema[name].fault) for name in field_order)
    valid = is_valid()
    return typed.withColumn(
        "outcome", coalesce("outcome", *errors, lit(VALID))
    ).withColumns(
        {
            **{name: when(valid, col(name)) for name in schema},
            "fenced": has_code_fence(raw),
        }
    )


def format_instructions(schema: AnswerSchema) -> str:
    """Build prompt instructions describing the output format that ``validate`` accepts."""
    fields = "\n".join(f"- {name}: {kind.description}" for name, kind in schema.items())
    return (
        "Reply with raw JSON: a single object, with no code fence and no other text around it. "
        f"It must have these keys:\n{fields}"
    )
